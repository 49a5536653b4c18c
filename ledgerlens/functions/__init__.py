"""Column expressions: code dictionaries, national-ID facts, money ratios, JSON profile fields,
normal forms and display text.  All are built-in Spark expressions that stay inside codegen."""
