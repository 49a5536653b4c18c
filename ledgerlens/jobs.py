"""Runnable jobs: each takes a Spark session and the folder holding the source tables
(``<folder>/<table>.parquet``) and returns the job's result DataFrame.

These are the entry points a scheduler calls; each one reads only the tables its plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import analytics as AN
from ledgerlens.plans import approx as AP
from ledgerlens.plans import intake as IN
from ledgerlens.plans import networks as NW
from ledgerlens.plans import book_run as BR
from ledgerlens.plans import defaulters as DF
from ledgerlens.plans import documents as DOC
from ledgerlens.plans import dossier as D
from ledgerlens.plans import facts as FX
from ledgerlens.plans import monitoring as MO
from ledgerlens.plans import outcomes as OC
from ledgerlens.plans import retention as RT
from ledgerlens.plans import screening as SC
from ledgerlens.plans import sections as S
from ledgerlens.session import scratch_path, shared_dir
from ledgerlens.streaming import jobs as ST
from ledgerlens.sources.tables import load_sources, read_table


def _src(spark: SparkSession, tables_dir: str):
    return load_sources(spark, tables_dir)


# Dossier sections, each over every order of the book.
def subjects_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.subjects(_src(spark, tables_dir))


def order_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.order_profile(_src(spark, tables_dir))


def repayment_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.repayment_schedule(_src(spark, tables_dir))


def collection_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.collection_calls(_src(spark, tables_dir))


def approval_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approval_history(_src(spark, tables_dir))


def application_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.application_history(_src(spark, tables_dir))


def address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.address_history(_src(spark, tables_dir))


def credit_evaluation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.credit_evaluation_history(_src(spark, tables_dir))


def account_credit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.account_credit_profile(_src(spark, tables_dir))


def bureau_a_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.bureau_a_scores(_src(spark, tables_dir))


def bureau_b_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.bureau_b_scores(_src(spark, tables_dir))


def risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.risk_profile(_src(spark, tables_dir))


def address_book_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.address_book_entries(_src(spark, tables_dir))


def declared_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.declared_contacts(_src(spark, tables_dir))


def login_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.login_history(_src(spark, tables_dir))


# Whole-table derivations.


def decode_order_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.decode_order_codes(_src(spark, tables_dir))


def national_id_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.national_id_facts(_src(spark, tables_dir))


def deposit_freeze_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.deposit_freeze_rate(_src(spark, tables_dir))


def risk_profile_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.risk_profile_flatten(_src(spark, tables_dir))


def phone_book_numbering(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.phone_book_numbering(_src(spark, tables_dir))


def latest_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.latest_risk_profile(_src(spark, tables_dir))


def latest_declared_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.latest_declared_contact(_src(spark, tables_dir))


def repayment_status_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.repayment_status_per_order(_src(spark, tables_dir))


def order_related_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.order_related_counts(_src(spark, tables_dir))


# The dossier: cells, sizes, one order, documents.
def dossier_cells(spark: SparkSession, tables_dir: str, requests=None, output_dir: str | None = None) -> DataFrame:
    """Build every requested order's dossier cells, write them partitioned by section, read back."""
    src = _src(spark, tables_dir)
    cells = D.build_cells(src, requests)
    path = output_dir or scratch_path(spark, "dossier-cells")
    D.write_cells(cells, path)
    return D.read_cells(spark, path)


def dossier_section_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.section_sizes(_src(spark, tables_dir))


def newest_order(spark: SparkSession, tables_dir: str) -> str | None:
    """The most recently created order number (a natural default for a one-order run)."""
    o = read_table(spark, tables_dir, "rental_orders").where(F.col("trade_no").isNotNull())
    row = o.orderBy(F.col("dt_created").desc_nulls_last(), F.col("trade_no").desc()).select("trade_no").first()
    return None if row is None else row[0]


def dossier_single_order(spark: SparkSession, tables_dir: str, trade_no: str | None = None,
                         documents_dir: str | None = None) -> DataFrame:
    """The dossier of one order number (trimmed, compared as text) and its document file.

    Without an order number the newest order of the book is used.
    """
    t = (trade_no if trade_no is not None else newest_order(spark, tables_dir) or "").strip()
    src = _src(spark, tables_dir)
    cells = D.build_cells(src, [t]).persist()
    folder = documents_dir or scratch_path(spark, "dossier-documents")
    DOC.write_documents(cells, folder)
    return cells


def dossier_documents(spark: SparkSession, tables_dir: str, requests=None,
                      documents_dir: str | None = None) -> DataFrame:
    """Render every requested order's document, write one file per order, return the documents."""
    src = _src(spark, tables_dir)
    cells_path = scratch_path(spark, "dossier-cells")
    D.write_cells(D.build_cells(src, requests), cells_path)
    cells, folder = D.read_cells(spark, cells_path), documents_dir or scratch_path(spark, "dossier-documents")
    DOC.write_documents(cells, folder)
    return DOC.read_documents(cells, folder)


def dossier_book_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                     batches: int = 4) -> DataFrame:
    """Resumable whole-book run; returns every committed cell (each order exactly once)."""
    out = output_dir or scratch_path(spark, "dossier-book")
    BR.run_book(_src(spark, tables_dir), out, batches)
    return BR.read_book_cells(spark, out)


# Portfolio and fraud analytics.
def identity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.identity_conflicts(_src(spark, tables_dir))


def multi_account_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.multi_account_persons(_src(spark, tables_dir))


def shared_phone_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.shared_phone_accounts(_src(spark, tables_dir))


def shared_id_card_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.shared_id_card_accounts(_src(spark, tables_dir))


def shared_device_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.shared_device_accounts(_src(spark, tables_dir))


def login_province_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.login_province_spread(_src(spark, tables_dir))


def delivery_address_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.delivery_address_reuse(_src(spark, tables_dir))


def contact_registered_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.contact_registered_overlap(_src(spark, tables_dir))


def person_order_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.person_order_velocity(_src(spark, tables_dir))


def blacklist_profile_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.blacklist_profile_hits(_src(spark, tables_dir))


def overdue_vintage_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.overdue_vintage_by_channel(_src(spark, tables_dir))


def collection_agent_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.collection_agent_daily(_src(spark, tables_dir))


def calls_after_payoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.calls_after_payoff(_src(spark, tables_dir))


def approval_mix_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.approval_mix_by_channel(_src(spark, tables_dir))


def status_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.status_by_month(_src(spark, tables_dir))


def sku_demand_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.sku_demand_monthly(_src(spark, tables_dir))


def deposit_coverage_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.deposit_coverage_by_channel(_src(spark, tables_dir))


def bureau_score_at_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.bureau_score_at_order(_src(spark, tables_dir))


def overdue_by_bureau_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.overdue_by_bureau_band(_src(spark, tables_dir))


def credit_utilization_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.credit_utilization_latest(_src(spark, tables_dir))


def overdue_collection_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.overdue_collection_queue(_src(spark, tables_dir))


def delinquency_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OC.delinquency_roll_rates(_src(spark, tables_dir))


def collection_call_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OC.collection_call_effect(_src(spark, tables_dir))


def risk_score_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OC.risk_score_comparison(_src(spark, tables_dir))


def profile_identity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SC.profile_identity_check(_src(spark, tables_dir))


def known_defaulter_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DF.known_defaulter_screening(_src(spark, tables_dir))


# Estimates, intake and extracts.
def approx_devices_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AP.approx_devices_per_account(_src(spark, tables_dir))


def overdue_days_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AP.overdue_days_quantiles(_src(spark, tables_dir))


def top_contact_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AP.top_contact_phones(_src(spark, tables_dir))


def audit_order_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AP.audit_order_sample(_src(spark, tables_dir))


def order_book_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "order-book-intake")
    return IN.order_book_intake(_src(spark, tables_dir), f"{base}/clean", f"{base}/quarantine")


def pay_plan_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the extract into a fresh current-state table twice (the second merge changes nothing)."""
    src = _src(spark, tables_dir)
    table = scratch_path(spark, "pay-plan-current")
    IN.pay_plan_upsert(spark, table, src.pay_plan)
    return IN.pay_plan_upsert(spark, table, src.pay_plan)


def risk_profile_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "risk-profile-intake")
    return IN.risk_profile_intake(_src(spark, tables_dir), f"{base}/clean", f"{base}/quarantine")


def operational_extract_for_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IN.operational_extract_for_requests(_src(spark, tables_dir))


# Streaming jobs, each drained over the stored table into a fresh table and checkpoint.
def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    shared_dir(spark)
    base = scratch_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def login_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, "login-stream")
    return ST.login_stream_ingest(spark, tables_dir, table, ckpt)


def new_device_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, "device-sightings")
    return ST.new_device_logins(spark, tables_dir, table, ckpt)


def login_hourly_province_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, "hourly-province")
    return ST.login_hourly_province_counts(spark, tables_dir, table, ckpt)


def order_velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, "velocity-alerts")
    return ST.order_velocity_alerts(spark, tables_dir, read_table(spark, tables_dir, "identity_map"), table, ckpt)


def latest_note_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, "latest-notes")
    return ST.latest_note_per_order(spark, tables_dir, table, ckpt)


def takeover_order_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, "takeover-alerts")
    return ST.takeover_order_alerts(spark, tables_dir, table, ckpt)


def pay_plan_stream_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    table, ckpt = _stream_paths(spark, "pay-plan-stream")
    return ST.pay_plan_stream_merge(spark, tables_dir, table, ckpt)


# Networks.
def linked_account_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    return NW.linked_account_clusters(_src(spark, tables_dir))


def device_account_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    return NW.device_account_components(_src(spark, tables_dir))


def contact_network_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    return NW.contact_network_counts(_src(spark, tables_dir))


def contact_graph_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    return NW.contact_graph_rank(_src(spark, tables_dir))


def overdue_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on orders before 2019, save the model under the shared folder, score 2019-01-01..05-14."""
    from ledgerlens.plans import model as ML

    shared_dir(spark)
    return ML.train_and_score(_src(spark, tables_dir), scratch_path(spark, "overdue-risk-model"))


def account_risk_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AN.account_risk_snapshot(_src(spark, tables_dir))


def dossier_label_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's cells with heading, source column and display label (the report's own labels)."""
    shared_dir(spark)
    return D.label_cells(_src(spark, tables_dir))


def assemble_dossier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's dossier assembled into JSON records: title and sections in order, large ones in parts."""
    shared_dir(spark)
    return D.build_dossiers(_src(spark, tables_dir))


def store_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MO.store_reconciliation(_src(spark, tables_dir))


def score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MO.score_drift(_src(spark, tables_dir))


def reapplied_after_rejection(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    return MO.reapplied_after_rejection(_src(spark, tables_dir))


def expired_customer_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all tables without expired customers to a new folder, and report what went."""
    return RT.remove_expired_customers(_src(spark, tables_dir), scratch_path(spark, "retained-tables"))
