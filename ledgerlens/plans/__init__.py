"""Query plans: dossier sections, the dossier itself, documents, analytics, intake and models."""
