"""The investigation dossier as one long table of cells, for one order or the whole book.

``cells(request_trade_no, section_no, row_no, col_no, label, value)``: fourteen sections in
report order.  Bullet sections show their first row as one ``label : value`` cell per column;
grid sections show a header row (``row_no = 0``, present even when the section is empty) and
then every section row.  Sections are never joined to each other; their cells are unioned, so a
large section only makes its own cells larger.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.display import display_sql, sql_string
from ledgerlens.functions.profile_json import FIELD_LABELS
from ledgerlens.operators.requests import known_requests
from ledgerlens.plans import sections as S
from ledgerlens.session import brief_shuffles, scratch_path, shared_dir, unsorted_writes
from ledgerlens.sources.tables import Sources

REQ = S.REQ
CELL_COLUMNS = ["request_trade_no", "section_no", "row_no", "col_no", "label", "value"]
# Request sets resolving to at most this many subject rows are planned from a local table.
LOCAL_SUBJECTS = 1_000
PLANNING_THREADS = 8
PART_ROWS = 1_000  # rows of each section in one part of an assembled dossier
TASK_ROWS = 50_000  # about how many rows of parties a task assembles, so that it can sort their texts in memory
PARTY_REQUESTS = 1_000  # about how many requests share the sections of their account and person at most
TITLE = "调查报告"  # report title: "investigation report"


@dataclass(frozen=True)
class Section:
    number: int
    heading: str
    query: str
    form: str  # "bullets" or "grid"


# Report layout: section number, heading, the section query, and its form.
LAYOUT = (
    Section(1, "基本信息", "order_profile", "bullets"),
    Section(2, "联系人信息", "declared_contacts", "bullets"),
    Section(3, "订单(还款|逾期)状态", "repayment_schedule", "grid"),
    Section(4, "催记", "collection_calls", "grid"),
    Section(5, "审核记录", "approval_history", "grid"),
    Section(6, "历史申请记录", "application_history", "grid"),
    Section(7, "历史申请地址", "address_history", "grid"),
    Section(8, "信用评估记录", "credit_evaluation_history", "grid"),
    Section(9, "芝麻信息", "account_credit_profile", "bullets"),
    Section(10, "拍拍信息", "bureau_a_scores", "grid"),
    Section(11, "同盾信息", "bureau_b_scores", "grid"),
    Section(12, "葫芦索伦信息", "risk_profile", "bullets"),
    Section(13, "通讯录", "address_book_entries", "grid"),
    Section(14, "登陆记录", "login_history", "grid"),
)
HEADINGS = {s.number: s.heading for s in LAYOUT}
# Sections of the order itself; all others are those of its account and person.
ORDER_SECTIONS = tuple(s for s in LAYOUT if s.query in ("order_profile", "repayment_schedule", "collection_calls", "approval_history"))
PARTY_SECTIONS = tuple(s for s in LAYOUT if s not in ORDER_SECTIONS)
# Numbers of the party's sections that are built in one query, each with a grid; both histories share their joins.
PARTY_QUERIES = ((2, 6, 7), (8, 9), (10, 11), (12, 13), (14,))


def column_labels(section: Section, columns: list[str], labels: dict | None = None) -> list[str]:
    """Display label of each column: the column name, or the profile field's report label."""
    custom = (labels or {}).get(section.number, {})
    out = []
    for c in columns:
        if c in custom:
            out.append(custom[c])
        elif section.query == "risk_profile" and c in FIELD_LABELS:
            out.append(FIELD_LABELS[c])
        else:
            out.append(c)
    return out


def section_frames(src: Sources, requests: DataFrame, subj: DataFrame, as_of: dt.date = S.AS_OF,
                   small: bool = False) -> dict:
    """The fourteen section DataFrames for ``requests``, sharing one subjects table and history.

    Of bullet sections, which show one row, only first rows are built.

    ``small`` (a checked bound on the subjects' row count) selects broadcast joins, so a
    one-order dossier filters every source where it is scanned instead of shuffling it.
    """
    history = S.person_history(src, subj, small)
    builders = {
        "order_profile": lambda: S.order_profile(src, requests, as_of, small),
        "declared_contacts": lambda: S.declared_contacts(src, requests, subj, small, first_only=True),
        "repayment_schedule": lambda: S.repayment_schedule(src, requests, small),
        "collection_calls": lambda: S.collection_calls(src, requests, small),
        "approval_history": lambda: S.approval_history(src, requests, small),
        "application_history": lambda: S.application_history(src, requests, subj, history, small),
        "address_history": lambda: S.address_history(src, requests, subj, history, small),
        "credit_evaluation_history": lambda: S.credit_evaluation_history(src, requests, subj, small),
        "account_credit_profile": lambda: S.account_credit_profile(src, requests, subj, small, first_only=True),
        "bureau_a_scores": lambda: S.bureau_a_scores(src, requests, subj, small),
        "bureau_b_scores": lambda: S.bureau_b_scores(src, requests, subj, small),
        "risk_profile": lambda: S.risk_profile(src, requests, subj, small, first_only=True),
        "address_book_entries": lambda: S.address_book_entries(src, requests, subj, small),
        "login_history": lambda: S.login_history(src, requests, subj, small),
    }
    # Planning a section may run its small hot-key count; the counts are independent jobs, so
    # they are submitted from a few threads and run side by side.
    with ThreadPoolExecutor(max_workers=PLANNING_THREADS) as pool:
        futures = {name: pool.submit(build) for name, build in builders.items()}
        return {name: f.result() for name, f in futures.items()}


def _payload_columns(section: Section, df: DataFrame) -> list[str]:
    if section.query == "address_book_entries":
        return [c for c in df.columns if c != REQ]  # id is both the row number and column 1
    return [c for c in df.columns if c not in (REQ, "row_no")]


def _shown(section: Section, df: DataFrame) -> tuple[DataFrame, str]:
    """The rows that the dossier shows of one section (bullets: first row only), and their number's column."""
    row_no = "id" if section.query == "address_book_entries" else "row_no"
    return df.where(F.col(row_no) == 1) if section.form == "bullets" else df, row_no


def section_cells(section: Section, df: DataFrame, labels: dict | None = None) -> DataFrame:
    """Data cells of one section (bullets: first row only)."""
    cols = _payload_columns(section, df)
    names = column_labels(section, cols, labels)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    df, row_no = _shown(section, df)
    items = F.expr("array(" + ", ".join(
        f"named_struct('label', {sql_string(label)}, 'value', {display_sql(c, types[c])}, "
        f"'column_name', {sql_string(c)})" for c, label in zip(cols, names)) + ")")
    exploded = df.select(F.col(REQ), F.col(row_no).cast("int").alias("row_no"), F.posexplode(items).alias("pos", "cell"))
    return exploded.select(REQ, F.lit(section.number).alias("section_no"), "row_no",
                           (F.col("pos") + 1).cast("int").alias("col_no"),
                           F.col("cell.label").alias("label"), F.col("cell.value").alias("value"),
                           F.col("cell.column_name").alias("column_name"))


def header_cells(known: DataFrame, frames: dict, labels: dict | None = None) -> DataFrame:
    """Header rows of every grid section for every known request, from one generator per request."""
    items = []
    for section in LAYOUT:
        if section.form != "grid":
            continue
        df = frames[section.query]
        cols = _payload_columns(section, df)
        for i, (c, label) in enumerate(zip(cols, column_labels(section, cols, labels)), start=1):
            items.append(f"named_struct('section_no', {section.number}, 'col_no', {i}, 'label', {sql_string(label)}, "
                         f"'column_name', {sql_string(c)})")
    h = known.select(F.col("trade_no").alias(REQ), F.explode(F.expr("array(" + ", ".join(items) + ")")).alias("h"))
    return h.select(REQ, F.col("h.section_no").alias("section_no"), F.lit(0).alias("row_no"),
                    F.col("h.col_no").alias("col_no"), F.col("h.label").alias("label"),
                    F.col("h.label").alias("value"), F.col("h.column_name").alias("column_name"))


def _resolve(src: Sources, requests, materialize: bool = True) -> tuple[DataFrame, DataFrame, bool | dict]:
    """The requested orders that the book has, their subjects, and whether these are few.

    For a handful of orders the last is the subjects' keys, which filter the scans.

    The request-to-person resolution is computed once and, unless ``materialize`` is off,
    checkpointed to the cluster's shared folder so the fourteen sections reuse it.
    """
    known = known_requests(S.requests_for(src, requests), src.rental_orders)
    subj = S.subjects(src, known)
    few = subj.limit(LOCAL_SUBJECTS + 1).collect()
    if len(few) <= LOCAL_SUBJECTS:
        # A handful of orders: keep the resolved subjects as a local table, so every section
        # plans broadcast joins and literal key filters at the scans.
        known = src.spark.createDataFrame(sorted({(r[REQ],) for r in few}), "trade_no string")
        keys = {"trade_no": sorted({r[REQ] for r in few})}
        for key in ("user_id", "risk_user_id"):
            keys[key] = sorted({r[key] for r in few if r[key] is not None})
        return known, src.spark.createDataFrame(few, subj.schema), keys
    if materialize:
        shared_dir(src.spark)
        subj, known = subj.checkpoint(eager=True), known.checkpoint(eager=True)
    return known, subj, S.is_small(subj)


def build_cells(src: Sources, requests=None, as_of: dt.date = S.AS_OF, labels: dict | None = None,
                materialize_subjects: bool = True, with_columns: bool = False) -> DataFrame:
    """Every requested order's dossier cells; requests absent from the book get none."""
    known, subj, small = _resolve(src, requests, materialize_subjects)
    frames = section_frames(src, known, subj, as_of, small)
    parts = [header_cells(known, frames, labels)]
    for section in LAYOUT:
        parts.append(section_cells(section, frames[section.query], labels))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*CELL_COLUMNS, "column_name") if with_columns else out.select(*CELL_COLUMNS)


def build_rows(src: Sources, requests=None, as_of: dt.date = S.AS_OF,
               labels: dict | None = None) -> tuple[DataFrame, dict[int, list[str]]]:
    """The cells of ``build_cells`` with one row for each section row, and the labels of each section's columns.

    ``(request_trade_no, section_no, row_no, values)``: a row's values in column order, as text.  Jobs that
    shuffle whole dossiers move this form, as it repeats neither labels nor keys for each cell.
    """
    known, subj, small = _resolve(src, requests)
    return _section_rows(section_frames(src, known, subj, as_of, small), known.select(F.col("trade_no").alias(REQ)), labels)


def _section_rows(frames: dict, every: DataFrame, labels: dict | None = None,
                  layout: tuple[Section, ...] = LAYOUT) -> tuple[DataFrame, dict[int, list[str]]]:
    """Header and section rows of ``layout`` as ``build_rows`` returns them.

    ``every`` has one row for each request; columns that it has besides are added to the request's rows.
    """
    added = [c for c in every.columns if c != REQ]
    columns = {s.number: _payload_columns(s, frames[s.query]) for s in layout}
    names = {s.number: column_labels(s, columns[s.number], labels) for s in layout}
    headers = F.array(*(F.struct(F.lit(s.number).alias("section_no"), F.lit(0).alias("row_no"),
                                 F.array(*map(F.lit, names[s.number])).alias("values")) for s in layout if s.form == "grid"))
    rows = every.select("*", F.explode(headers).alias("h")).select(*every.columns, "h.*")
    for section in layout:
        df, row_no = _shown(section, frames[section.query])
        values = ", ".join(display_sql(c, df.schema[c].dataType) for c in columns[section.number])
        shown = df.select(REQ, F.lit(section.number).alias("section_no"), F.col(row_no).cast("int").alias("row_no"),
                          F.expr(f"array({values})").alias("values"))
        rows = rows.unionByName(shown.join(every, REQ) if added else shown)
    return rows, names


def column_heads(names: dict[int, list[str]]) -> Column:
    """Number and label of each column of the row's section, for rows of ``build_rows``."""
    heads = F.create_map(*[x for number, labels in names.items() for x in (F.lit(number), F.array(*(
        F.struct(F.lit(i).alias("col_no"), F.lit(label).alias("label")) for i, label in enumerate(labels, start=1))))])
    return F.element_at(heads, F.col("section_no"))


def label_cells(src: Sources, requests=None, labels: dict | None = None, headings: dict | None = None,
                as_of: dt.date = S.AS_OF) -> DataFrame:
    """Cells with their section heading, source column and display label, for re-labelled reports.

    ``labels`` maps a section number to ``{column: label}`` and ``headings`` maps a section
    number to a heading; anything not given keeps the report's own label or heading.
    """
    cells = build_cells(src, requests, as_of, labels, with_columns=True)
    names = dict(HEADINGS) | dict(headings or {})
    table = F.create_map(*[x for k, v in sorted(names.items()) for x in (F.lit(k), F.lit(v))])
    return cells.select(REQ, "section_no", F.element_at(table, F.col("section_no")).alias("heading"), "row_no", "col_no",
                        "column_name", "label", "value")


def section_sizes(src: Sources, requests=None) -> DataFrame:
    """Rows and columns of each of the fourteen sections per known request, without building cells.

    A grid has its columns even when it has no rows; an empty bullet section has none.
    """
    known, subj, small = _resolve(src, requests)
    frames = section_frames(src, known, subj, small=small)
    counts = None
    for section in LAYOUT:
        frame = frames[section.query]
        row_no = F.col("id" if section.query == "address_book_entries" else "row_no")
        rows = frame.groupBy(REQ).agg(F.max(row_no).cast("int").alias("n_rows")).select(
            REQ, F.lit(section.number).alias("section_no"), "n_rows")
        counts = rows if counts is None else counts.unionByName(rows)
    layout = F.array(*(F.struct(F.lit(s.number).alias("section_no"), F.lit(s.form == "grid").alias("grid"),
                                F.lit(len(_payload_columns(s, frames[s.query]))).alias("width")) for s in LAYOUT))
    every = known.select(F.col("trade_no").alias(REQ), F.explode(layout).alias("s")).select(REQ, "s.*")
    n_rows = F.coalesce("n_rows", F.lit(0))
    return every.join(counts, [REQ, "section_no"], "left").select(
        REQ, "section_no", F.when(F.col("grid"), n_rows).otherwise(F.least(n_rows, F.lit(1))).alias("n_rows"),
        F.when(F.col("grid") | (n_rows > 0), F.col("width")).otherwise(0).alias("n_cols"))


def write_cells(cells: DataFrame, path: str, mode: str = "error") -> None:
    """Persist the cell table partitioned by section number."""
    with unsorted_writes(cells.sparkSession, len(LAYOUT)):
        cells.write.mode(mode).partitionBy("section_no").parquet(path)


def read_cells(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CELL_COLUMNS)


def _part_no() -> Column:
    return (F.greatest(F.col("row_no") - 1, F.lit(0)) / PART_ROWS).cast("int") + 1


def assemble_dossiers(cells: DataFrame, names: dict[int, list[str]] | None = None,
                      layout: tuple[Section, ...] = LAYOUT, place: str = REQ, tasks: int | None = None) -> DataFrame:
    """Each order's title and sections in report order, with their cells, in parts of bounded size.

    ``cells`` is the cell table, or the rows of ``build_rows`` with their labels in ``names``.

    ``(request_trade_no, part_no, title, sections: array<struct<section_no, heading, form, cells:
    array<struct<row_no, col_no, label, value>>>>)``.  Part ``n`` holds the ``n``-th ``PART_ROWS`` rows of every
    section, so most orders have one part, and a busy account's logins spread over many.  The first part
    has all sections of ``layout``, also those without cells.  Rows are placed by their part and the column
    ``place``, which is also returned and must be the same for all rows of an order; ``tasks`` fixes over how many tasks.
    """
    headings = F.create_map(*[x for s in LAYOUT for x in (F.lit(s.number), F.lit(s.heading))])
    forms = F.create_map(*[x for s in LAYOUT for x in (F.lit(s.number), F.lit(s.form))])
    keys = list(dict.fromkeys([place, "part_no", REQ]))
    # Both groupings below find the rows of a part in one place, so nothing else is shuffled.
    placed = cells.withColumn("part_no", _part_no()).repartition(*([tasks] if tasks else []), place, "part_no")
    item = ["row_no", "col_no", "label", "value"] if names is None else ["row_no", "values"]
    listed = F.sort_array(F.collect_list(F.struct(*item)))
    per_section = placed.groupBy(*keys, "section_no").agg(listed.alias("cells"))
    if names is not None:
        row_cells = lambda row: F.zip_with(column_heads(names), row["values"], lambda head, value: F.struct(
            row["row_no"].alias("row_no"), head["col_no"].alias("col_no"), head["label"].alias("label"), value.alias("value")))
        per_section = per_section.withColumn("cells", F.flatten(F.transform("cells", row_cells)))
    found = per_section.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("section_no", "cells"))).alias("found"))
    numbers = F.filter(F.array(*(F.lit(s.number) for s in layout)),
                       lambda n: (F.col("part_no") == 1) | F.map_contains_key("found", n))
    none = F.array().cast(per_section.schema["cells"].dataType)
    sections = F.transform(numbers, lambda n: F.struct(
        n.alias("section_no"), F.element_at(headings, n).alias("heading"), F.element_at(forms, n).alias("form"),
        F.coalesce(F.element_at("found", n), none).alias("cells")))
    return found.select(*keys, F.lit(TITLE).alias("title"), sections.alias("sections"))


def _section_texts(dossiers: DataFrame) -> DataFrame:
    """``dossiers`` of ``assemble_dossiers`` with each section as ``struct<section_no, n_cells, content>``, its JSON text."""
    text = lambda s: F.struct(s["section_no"].alias("section_no"), F.size(s["cells"]).cast("bigint").alias("n_cells"),
                              F.to_json(s, {"ignoreNullFields": "false"}).alias("content"))
    return dossiers.drop("title").withColumn("sections", F.transform("sections", text))


def _joined_texts(texts: DataFrame) -> DataFrame:
    """Each part of a dossier as one JSON text, from the texts of its sections."""
    content = F.concat(F.lit(f'{{"title":"{TITLE}","sections":['), F.array_join("sections.content", ","), F.lit("]}"))
    n_cells = F.aggregate("sections.n_cells", F.lit(0).cast("bigint"), lambda total, n: total + n)
    return texts.select(REQ, "part_no", F.lit(TITLE).alias("title"), n_cells.alias("n_cells"), content.alias("content"))


def dossier_json(cells: DataFrame, names: dict[int, list[str]] | None = None) -> DataFrame:
    """``(request_trade_no, part_no, title, n_cells, content)``: each part of the assembled dossiers as JSON text."""
    return _joined_texts(_section_texts(assemble_dossiers(cells, names)))


def parties(subj: DataFrame) -> DataFrame:
    """``subj`` with ``party``, which requests of one account and one person have in common.

    Such requests have the same ``PARTY_SECTIONS``.  An account with very many orders is several parties, and
    a request with several subject rows is one of its own.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("none"))
    count = lambda *keys: F.count(F.lit(1)).over(Window.partitionBy(*keys))
    share = F.pmod(F.xxhash64(REQ), F.floor(count("user_id", "risk_user_id") / PARTY_REQUESTS) + 1)
    return subj.withColumn("party", F.when(count(REQ) > 1, F.concat(F.lit("order "), REQ)).otherwise(
        F.concat_ws(" ", F.lit("account"), text("user_id"), text("risk_user_id"), share.cast("string"))))


def build_dossiers(src: Sources, requests=None, as_of: dt.date = S.AS_OF, labels: dict | None = None) -> DataFrame:
    """The dossiers of ``dossier_json`` for every requested order.

    The sections of an account and its person are built and assembled once, and only their finished texts are
    copied to the orders.  So the rows that are stored and shuffled do not grow with the orders of an account.
    """
    known, subj, small = _resolve(src, requests)
    shared_dir(src.spark)
    members = parties(subj).checkpoint(eager=True)
    subject = [F.col("party").alias(REQ), "user_id", "risk_user_id"]
    several = F.col("party").startswith("order ")
    party_subj = members.where(~several).select(subject).distinct().unionByName(members.where(several).select(subject))
    frames = section_frames(src, known, party_subj.checkpoint(eager=True), as_of, small)

    every, names = members.select(F.col("party").alias(REQ)).distinct(), {}
    path = scratch_path(src.spark, "party-rows")
    # A query for a few sections at a time keeps the plans small, and its shuffle files go before the next one starts.
    for numbers in PARTY_QUERIES:
        rows, labelled = _section_rows(frames, every, labels, tuple(s for s in PARTY_SECTIONS if s.number in numbers))
        names |= labelled
        with brief_shuffles(src.spark):
            rows.write.mode("append").option("compression", "zstd").parquet(path)
    rows = src.spark.read.schema(rows.schema).parquet(path)
    tasks = 1 + rows.count() // TASK_ROWS
    shared = _section_texts(assemble_dossiers(rows, names, PARTY_SECTIONS, tasks=tasks)).select(
        F.col(REQ).alias("party"), "part_no", F.col("sections").alias("shared"))

    orders = members.select(REQ, "party").distinct()
    own_rows, own_names = _section_rows(frames, orders, labels, ORDER_SECTIONS)
    # Later parts may have rows of the party only; a row of no section makes them parts of the order too.
    later = rows.where(_part_no() > 1).groupBy(F.col(REQ).alias("party"), _part_no()).agg(F.min("row_no").alias("row_no"))
    own_rows = own_rows.unionByName(orders.join(later.select("party", "row_no"), "party").select(
        REQ, "party", F.lit(0).alias("section_no"), "row_no", F.array().cast("array<string>").alias("values")))
    own = _section_texts(assemble_dossiers(own_rows, own_names, ORDER_SECTIONS, "party", tasks))
    both = F.sort_array(F.concat("sections", F.coalesce("shared", F.array().cast(own.schema["sections"].dataType))))
    return _joined_texts(own.join(shared, ["party", "part_no"], "left").withColumn("sections", both))
