"""Keyed loads of provider documents into the raw tables.

A load turns usable documents into candidate rows, checks each candidate
against the table's constraints, and appends, for every key that is not yet
stored, the first candidate in a fixed order.  Stored rows are never
updated.  Rejected candidates go to quarantine with their reasons.

Scale: the first candidate of a key is found with a partial ``min_by``
aggregate, so a key shared by a third of all candidates is combined
map-side instead of in one task.  A run writes only its own ``load_run``
partition of the raw and quarantine tables, with dynamic partition
overwrite, and checks keys against the table without that partition: a run
that is restarted or retried writes the same partition again instead of
adding to it, so nothing is written twice and stored rows are never touched.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas as S
from ledgerlake.functions import (
    coerce_decimal,
    corrected_date,
    is_blank,
    stable_id,
    strict_date,
    timestamp_ntz_literal,
)
from ledgerlake.operators import documents as D
from ledgerlake.operators.screening import parse_responses
from ledgerlake.sources.warehouse import Warehouse, not_from, path_exists

QUARANTINE = "data_quarantine"
KEY_PARTS = 16
_MARKER_SCHEMA = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("step", T.StringType())])


def new_run_id() -> str:
    """A fresh load run id."""
    return uuid.uuid4().hex


def now() -> _dt.datetime:
    """The current UTC time without zone, for run times."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _too_long(c: str, n: int) -> Column:
    return F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))


def _reasons(pairs: list[tuple[str, Column]]) -> Column:
    """Array of the codes whose condition holds, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in pairs]))


def statement_reasons() -> Column:
    """Constraint failures of a raw statement row, in a fixed order."""
    return _reasons(
        [
            ("symbol_missing", F.col("symbol").isNull() | is_blank(F.col("symbol"))),
            ("symbol_too_long", _too_long("symbol", 50)),
            ("date_invalid", strict_date(F.col("fiscaldateending")).isNull()),
            ("currency_too_long", _too_long("reportedcurrency", 10)),
        ]
    )


def profile_reasons() -> Column:
    """Constraint failures of a raw profile row, in a fixed order.

    Dates are judged on their text (``_<column>_text``): present text that is
    not a real YYYY-MM-DD date fails.
    """
    limits = S.COMPANY_OVERVIEW.max_lengths
    text_long = F.lit(False)
    for c, n in limits.items():
        if c not in ("symbol", "currency"):
            text_long = text_long | _too_long(c, n)
    bad_date = F.lit(False)
    for c in S.PROFILE_DATE_COLUMNS:
        text = F.col(f"_{c}_text")
        bad_date = bad_date | (text.isNotNull() & strict_date(text).isNull())
    return _reasons(
        [
            ("symbol_missing", F.col("symbol").isNull() | is_blank(F.col("symbol"))),
            ("symbol_too_long", _too_long("symbol", 50)),
            ("text_too_long", text_long),
            ("date_invalid", bad_date),
            ("currency_too_long", _too_long("currency", 10)),
        ]
    )


@dataclass
class Candidates:
    """Candidate rows of one raw table with their ordering and constraint reasons.

    ``rows`` has the table's columns (without ``_load_timestamp``), the
    ``order`` columns and an array column ``reasons``; ``ids`` name one
    candidate uniquely (copies of a response share them).
    """

    spec: S.TableSpec
    rows: DataFrame
    order: list[str]
    ids: list[str]

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.spec.columns if c != "_load_timestamp"]


def statement_candidates(parsed: DataFrame, endpoint: str, by_landing: bool = False) -> Candidates:
    """Candidates of a statement table from parsed responses.

    Ordered by fetch time (or by landing time for streaming loads), then
    response id, then position in the document.
    """
    spec, _ = S.STATEMENT_LOADS[endpoint]
    typed = D.typed_statement_reports(parsed, endpoint, keep=("batch_id",))
    first_time = "landed_at" if by_landing else "fetched_at"
    return Candidates(
        spec,
        typed.withColumn("reasons", statement_reasons()),
        order=[first_time, "response_id", "report_index"],
        ids=["response_id", "report_index"],
    )


def profile_candidates(parsed: DataFrame, by_landing: bool = False) -> Candidates:
    """Candidates of the raw profile table: flattened, typed profile documents."""
    flat = D.flatten_profiles(parsed, keep=("landed_at", "batch_id"))
    typed = flat.select(
        "response_id",
        "fetched_at",
        "landed_at",
        "batch_id",
        *S.PROFILE_TEXT_COLUMNS,
        *[coerce_decimal(F.col(c)).alias(c) for c in S.PROFILE_NUMERIC_COLUMNS],
        *[F.col(c).alias(f"_{c}_text") for c in S.PROFILE_DATE_COLUMNS],
        *[strict_date(F.col(c)).alias(c) for c in S.PROFILE_DATE_COLUMNS],
    )
    typed = typed.withColumn("reasons", profile_reasons())
    first_time = "landed_at" if by_landing else "fetched_at"
    return Candidates(S.COMPANY_OVERVIEW, typed, order=[first_time, "response_id"], ids=["response_id"])


def rejected_rows(c: Candidates) -> DataFrame:
    """Candidates failing a constraint, one row per candidate."""
    return c.rows.filter(F.size("reasons") > 0).dropDuplicates(c.ids)


def corrected_candidates(c: Candidates) -> Candidates:
    """Statement candidates rejected only for a misspelt period, with the period corrected.

    Those whose period names no real day are left out.
    """
    rows = c.rows.filter(F.col("reasons") == F.array(F.lit("date_invalid"))).withColumn(
        "fiscaldateending", corrected_date(F.col("fiscaldateending"))
    )
    rows = rows.filter(F.col("fiscaldateending").isNotNull()).withColumn("reasons", statement_reasons())
    return Candidates(c.spec, rows, c.order, c.ids)


def first_per_key(c: Candidates) -> DataFrame:
    """The first constraint-passing candidate of each key, as table columns plus its order and origin."""
    valid = c.rows.filter(F.size("reasons") == 0)
    keys = list(c.spec.key)
    kept = [v for v in c.value_columns if v not in keys] + list(dict.fromkeys([*c.order, *S.ORIGIN]))
    first = F.min_by(F.struct(*kept), F.struct(*c.order)).alias("_first")
    return valid.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{v}").alias(v) for v in kept])


def accepted_rows(c: Candidates, stored: DataFrame) -> DataFrame:
    """First candidate of each key not yet stored, in table column order (no timestamp)."""
    return _new_rows(c, stored).select(*c.value_columns)


def _new_rows(c: Candidates, stored: DataFrame) -> DataFrame:
    keys = list(c.spec.key)
    return first_per_key(c).join(stored.select(*keys), keys, "left_anti")


def key_conflicts(c: Candidates, stored: DataFrame) -> DataFrame:
    """Constraint-passing candidates a keyed append refuses, with the reason.

    'stored' when the key is already in the table, else 'earlier_in_batch'
    when an earlier candidate has the key.
    """
    reason = F.when(F.col("_stored"), "stored").when(
        F.struct(*c.order) != F.col("_first_order"), "earlier_in_batch"
    )
    valid = _with_key_state(c, stored).filter(F.size("reasons") == 0)
    return valid.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def _with_key_state(c: Candidates, stored: DataFrame) -> DataFrame:
    """Distinct candidates with the order of their key's first one and whether the key is stored.

    The candidates of a key are spread over ``KEY_PARTS`` join keys, and the one row
    per key that they are joined with is repeated for each, so a hot key is shared
    among tasks.
    """
    keys = list(c.spec.key)
    # Both branches read the de-duplicated candidates, so Spark reuses one shuffle of them.
    distinct = Candidates(c.spec, c.rows.dropDuplicates(c.ids), c.order, c.ids)
    firsts = first_per_key(distinct).select(*keys, F.struct(*c.order).alias("_first_order"))
    stored_keys = stored.select(*keys).distinct().withColumn("_stored", F.lit(True))
    per_key = firsts.join(stored_keys, keys, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1)))
    )
    part = F.pmod(F.xxhash64(*c.ids), F.lit(KEY_PARTS)).cast("int")
    return distinct.rows.withColumn("_part", part).join(per_key, [*keys, "_part"], "left").drop("_part")


def quarantine_records(c: Candidates, run_id: str, run_time: _dt.datetime) -> DataFrame:
    """Rejected candidates in the quarantine table's shape."""
    rej = rejected_rows(c)
    keys = list(c.spec.key)
    record_id = F.concat_ws("|", *[F.coalesce(F.col(k), F.lit("")) for k in keys])
    # A date that could not be read is kept as the text it came as.
    values = [
        F.coalesce(F.col(v).cast("string"), F.col(f"_{v}_text")).alias(v) if f"_{v}_text" in c.rows.columns else F.col(v)
        for v in c.value_columns
    ]
    content = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
    return rej.select(
        stable_id(run_id, F.lit(c.spec.name), *[F.col(i) for i in c.ids]).alias("quarantine_id"),
        F.lit(c.spec.name).alias("table_name"),
        record_id.alias("record_id"),
        content.alias("data_content"),
        F.array_join("reasons", ",").alias("reason"),
        timestamp_ntz_literal(run_time).alias("quarantine_time"),
    )


@dataclass
class KeyedLoad:
    """One run of a keyed load into a raw table, restartable step by step.

    Steps: ``quarantine`` writes the rejected candidates as the run's
    partition of the quarantine table, and ``append`` writes the first
    candidate of every key not stored before this run as the run's load
    partition of the raw table.  Keys are checked against the table without
    the run's own partition, and each write replaces only that partition, so
    a step that is repeated after an interruption writes the same rows again
    instead of adding to them.  Each step records a marker when done; ``run``
    performs the missing steps from one evaluation of the candidates.
    Candidates of withdrawn ingestion runs are passed over.
    """

    warehouse: Warehouse
    spec: S.TableSpec
    candidates: Candidates
    run_id: str
    run_time: _dt.datetime
    _stored: DataFrame | None = field(default=None, repr=False)
    _completed: set = field(default_factory=set, repr=False)

    def __post_init__(self) -> None:
        c, withdrawn = self.candidates, self.warehouse.withdrawn_batches()
        if withdrawn:
            self.candidates = Candidates(c.spec, c.rows.filter(not_from(withdrawn)), c.order, c.ids)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def run_dir(self) -> str:
        return os.path.join(self.warehouse.write_root, "_load_runs", self.spec.name, self.run_id)

    def _marker(self, step: str) -> str:
        return os.path.join(self.run_dir, "steps", step)

    def done(self, step: str) -> bool:
        """Whether the step's marker exists (remembered once seen in this process)."""
        if step not in self._completed and path_exists(self.spark, self._marker(step), _MARKER_SCHEMA):
            self._completed.add(step)
        return step in self._completed

    def _mark(self, step: str) -> None:
        self.spark.createDataFrame([(self.run_id, step)], _MARKER_SCHEMA).coalesce(1).write.mode(
            "overwrite"
        ).parquet(self._marker(step))
        self._completed.add(step)

    def stored(self) -> DataFrame:
        """Rows stored before this run (this run's own partition excluded)."""
        if self._stored is None:
            self._stored = self.warehouse.raw(self.spec.name, self.spec.schema, exclude_run=self.run_id)
        return self._stored

    def quarantine(self) -> None:
        """Write the run's rejected candidates to its quarantine partition."""
        if self.done("quarantine"):
            return
        rows = quarantine_records(self.candidates, self.run_id, self.run_time)
        self.warehouse.append_run(QUARANTINE, rows.withColumn("table", F.col("table_name")), self.run_id, ("table",))
        self._mark("quarantine")

    def replay(self, run_id: str) -> DataFrame:
        """Append this load's rejected reports whose period was only misspelt, as a load run of their own.

        Keys that are stored by then are refused as in any load, so a second replay appends
        nothing. Quarantined rows stay as a record. Returns the rows appended.
        """
        again = KeyedLoad(self.warehouse, self.spec, corrected_candidates(self.candidates), run_id, self.run_time)
        again.append()
        return again.accepted()

    def append(self) -> None:
        """Write the run's accepted rows to its load partition of the raw table."""
        if self.done("append"):
            return
        ts = timestamp_ntz_literal(self.run_time).alias("_load_timestamp")
        new = _new_rows(self.candidates, self.stored())
        accepted = new.select(*self.candidates.value_columns, ts, *S.ORIGIN)
        self.warehouse.append_run(self.spec.name, accepted, self.run_id)
        self._mark("append")

    def accepted(self) -> DataFrame:
        """The rows this run appended."""
        return self.warehouse.run_rows(self.spec.name, self.spec.schema, self.run_id)

    def rejected(self) -> DataFrame:
        """The rows this run quarantined."""
        return self.warehouse.run_rows(QUARANTINE, S.DATA_QUARANTINE.schema, self.run_id).filter(
            F.col("table_name") == self.spec.name
        )

    def run(self) -> DataFrame:
        """Perform every step not yet done and return the rows this run appended."""
        if not (self.done("quarantine") and self.done("append")):
            original = self.candidates
            rows = original.rows.persist(StorageLevel.MEMORY_AND_DISK)
            self.candidates = Candidates(original.spec, rows, original.order, original.ids)
            try:
                self.quarantine()
                self.append()
            finally:
                self.candidates = original
                rows.unpersist()
        return self.accepted()


def read_quarantine(warehouse: Warehouse) -> DataFrame:
    """Every quarantined row of every load run in the warehouse."""
    df = warehouse.appended(QUARANTINE, S.DATA_QUARANTINE.schema)
    if df is None:
        return warehouse.spark.createDataFrame([], S.DATA_QUARANTINE.schema)
    return df


def statement_load(
    warehouse: Warehouse,
    responses: DataFrame,
    endpoint: str,
    run_id: str,
    run_time: _dt.datetime,
    by_landing: bool = False,
    companies: DataFrame | None = None,
) -> KeyedLoad:
    """A keyed load of one statement endpoint's landed responses into its raw table."""
    spec, _ = S.STATEMENT_LOADS[endpoint]
    parsed = parse_responses(responses.filter(F.col("endpoint") == endpoint), companies=companies)
    return KeyedLoad(warehouse, spec, statement_candidates(parsed, endpoint, by_landing), run_id, run_time)


def profile_load(
    warehouse: Warehouse,
    responses: DataFrame,
    run_id: str,
    run_time: _dt.datetime,
    by_landing: bool = False,
    companies: DataFrame | None = None,
) -> KeyedLoad:
    """A keyed load of landed profile documents into the raw profile table."""
    parsed = parse_responses(responses.filter(F.col("endpoint") == S.ENDPOINT_OVERVIEW))
    candidates = profile_candidates(parsed, by_landing)
    if companies is not None:
        candidates.rows = candidates.rows.join(companies, "symbol", "left_semi")
    return KeyedLoad(warehouse, S.COMPANY_OVERVIEW, candidates, run_id, run_time)


def all_loads(
    warehouse: Warehouse,
    responses: DataFrame,
    run_id: str,
    run_time: _dt.datetime,
    by_landing: bool = False,
    companies: DataFrame | None = None,
) -> list[KeyedLoad]:
    """The four raw loads of one run, profiles first; with ``companies`` (``symbol``) only their documents."""
    return [profile_load(warehouse, responses, run_id, run_time, by_landing, companies)] + [
        statement_load(warehouse, responses, e, run_id, run_time, by_landing, companies) for e in S.STATEMENT_ENDPOINTS
    ]


def classify_candidates(c: Candidates, stored: DataFrame) -> DataFrame:
    """Each distinct candidate with its fate in a keyed load.

    'rejected' (fails a constraint), 'stored' (key already in the table),
    'earlier_in_batch' (an earlier candidate has the key) or 'accepted'.
    """
    fate = (
        F.when(F.size("reasons") > 0, "rejected")
        .when(F.col("_stored"), "stored")
        .when(F.struct(*c.order) != F.col("_first_order"), "earlier_in_batch")
        .otherwise("accepted")
    )
    return _with_key_state(c, stored).select(*c.ids, *c.spec.key, fate.alias("fate"))


def load_health(responses: DataFrame, stored_tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: candidates, and how many a keyed load would accept, reject or refuse.

    Computed without writing anything.  Every candidate is counted once, so
    ``n_candidates = n_accepted + n_rejected + n_stored_conflicts +
    n_batch_conflicts``.
    """
    fates = None
    loads = [(S.COMPANY_OVERVIEW, None)] + [(S.STATEMENT_LOADS[e][0], e) for e in S.STATEMENT_ENDPOINTS]
    for spec, endpoint in loads:
        wanted = S.ENDPOINT_OVERVIEW if endpoint is None else endpoint
        parsed = parse_responses(responses.filter(F.col("endpoint") == wanted))
        cands = profile_candidates(parsed) if endpoint is None else statement_candidates(parsed, endpoint)
        part = classify_candidates(cands, stored_tables[spec.name]).select(
            F.lit(spec.name).alias("table_name"), "fate"
        )
        fates = part if fates is None else fates.unionByName(part)
    counts = fates.groupBy("table_name").agg(
        F.count("*").alias("n_candidates"),
        F.count_if(F.col("fate") == "accepted").alias("n_accepted"),
        F.count_if(F.col("fate") == "rejected").alias("n_rejected"),
        F.count_if(F.col("fate") == "stored").alias("n_stored_conflicts"),
        F.count_if(F.col("fate") == "earlier_in_batch").alias("n_batch_conflicts"),
    )
    # Tables without a single candidate still get a row.
    names = responses.sparkSession.createDataFrame([(n,) for n in S.RAW_TABLES], "table_name string")
    return names.join(counts, "table_name", "left").select(
        "table_name",
        *[
            F.coalesce(F.col(c), F.lit(0)).alias(c)
            for c in ("n_candidates", "n_accepted", "n_rejected", "n_stored_conflicts", "n_batch_conflicts")
        ],
    )
