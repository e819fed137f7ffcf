"""Turning usable provider documents into rows.

Profile documents become one flat row each; statement documents are unnested
into one row per quarterly (or annual) report.  Field names are matched after
cleaning, so 'totalRevenue' fills ``totalrevenue`` and '52WeekHigh' fills
``_52weekhigh``; a document in which two names clean to the same column is
ambiguous and gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import schemas as S
from ledgerlake.functions import (
    clean_name_col,
    coerce_decimal,
    null_sentinel,
)
from ledgerlake.operators.screening import evaluate_once, usable


def _collides(m: Column) -> Column:
    """True when two keys of the map clean to the same name."""
    return F.size(F.array_distinct(F.transform(F.map_keys(m), clean_name_col))) < F.size(m)


def _cleaned(m: Column) -> Column:
    """The map with cleaned keys; only call where the keys do not collide."""
    return F.map_from_entries(
        F.transform(
            F.map_entries(m),
            lambda e: F.struct(clean_name_col(e["key"]).alias("key"), e["value"].alias("value")),
        )
    )


def flatten_profiles(parsed: DataFrame, *, replace_sentinels: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per usable profile document with the 52 profile fields as text.

    Input is the output of ``parse_responses``, whose columns ``keep`` are added.  Copies of
    a response are removed.  With ``replace_sentinels`` a value exactly 'None' or '-' is null.
    """
    kept = ["response_id", "fetched_at", *keep]
    entries = F.transform(
        F.map_entries("doc"),
        lambda e: F.named_struct(F.lit("key"), clean_name_col(e["key"]), F.lit("value"), e["value"]),
    )
    docs = evaluate_once(
        usable(parsed, [S.ENDPOINT_OVERVIEW]).select(*kept, "doc"), entries.alias("_entries")
    )
    unique_names = F.size(F.array_distinct(F.col("_entries.key"))) == F.size("_entries")
    docs = docs.filter(unique_names).select(*kept, F.map_from_entries("_entries").alias("m"))

    def field(c: str) -> Column:
        v = F.col("m").getItem(c)
        return (null_sentinel(v) if replace_sentinels else v).alias(c)

    return docs.select(*kept, *[field(c) for c in S.PROFILE_COLUMNS]).dropDuplicates(
        ["response_id"]
    )


def null_sentinel_counts(parsed: DataFrame) -> DataFrame:
    """Per profile field: present values and how many are 'None' or '-'."""
    raw = flatten_profiles(parsed, replace_sentinels=False)
    aggs = []
    for c in S.PROFILE_COLUMNS:
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"{c}__present"),
            F.count_if(v == "None").alias(f"{c}__none"),
            F.count_if(v == "-").alias(f"{c}__dash"),
        ]
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                F.col(f"{c}__present").alias("n_present"),
                F.col(f"{c}__none").alias("n_none"),
                F.col(f"{c}__dash").alias("n_dash"),
            )
            for c in S.PROFILE_COLUMNS
        ]
    )
    return wide.select(F.inline(rows))


def _statement_reports(parsed: DataFrame, endpoints, column: str = "reports") -> DataFrame:
    kept = ["response_id", "endpoint", "fetched_at", "landed_at", "requested_symbol"]
    # The symbol is taken out first, or each report's row would get a copy of the whole document.
    docs = usable(parsed, endpoints).select(*kept, F.col("doc").getItem("symbol").alias("symbol"), column)
    return docs.select(*kept, "symbol", F.posexplode(column).alias("report_index", "report"))


def explode_quarterly_reports(parsed: DataFrame) -> DataFrame:
    """One row per quarterly report of each usable statement document."""
    rows = _statement_reports(parsed, S.STATEMENT_ENDPOINTS)
    r = F.col("report")
    return rows.select(
        "response_id",
        "endpoint",
        "symbol",
        F.col("report_index").cast("int").alias("report_index"),
        r.getItem("fiscalDateEnding").alias("fiscal_date_ending"),
        r.getItem("reportedCurrency").alias("reported_currency"),
        F.size(r).cast("int").alias("n_fields"),
    ).dropDuplicates(["response_id", "report_index"])


def typed_statement_reports(
    parsed: DataFrame, endpoint: str, column: str = "reports", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Reports of one statement endpoint with the raw table's columns and types.

    Rows keep ``response_id``, ``report_index``, ``fetched_at`` and
    ``landed_at`` for ordering, and the response's columns ``keep``.  Copies of a response are *not* removed here;
    callers that list rows remove them, while keyed loads resolve them with
    the rest of a key's candidates.

    Reports of one document nearly always share one key set, so field names
    are cleaned once per document: each target column is resolved to the raw
    key that cleans to it, and every report is read by plain map lookups.
    Only a document in which two different raw names clean to one column
    takes the exact per-report path.
    """
    spec, measure_map = S.STATEMENT_LOADS[endpoint]
    measure_cols = [c.name for c in spec.schema.fields if c.dataType == S.DECIMAL]
    source_of = {target: source for source, target in measure_map.items()}
    wanted = {"fiscaldateending": "fiscaldateending", "reportedcurrency": "reportedcurrency"}
    wanted.update({c: source_of[c] for c in measure_cols})

    reports = F.col(column)
    doc_keys = F.array_distinct(F.flatten(F.transform(reports, F.map_keys)))
    named = F.transform(doc_keys, lambda k: F.named_struct(F.lit("raw"), k, F.lit("clean"), clean_name_col(k)))
    docs = evaluate_once(
        # Without the whole document, which each report's row would get a copy of.
        usable(parsed, [endpoint]).select(
            "response_id", "fetched_at", "landed_at", *keep, F.col("doc").getItem("symbol").alias("doc_symbol"), column
        ),
        named.alias("_named"),
    )
    ambiguous = F.size(F.array_distinct(F.col("_named.clean"))) < F.size("_named")
    def raw_name_of(src: str) -> Column:
        return F.try_element_at(F.filter("_named", lambda p: p["clean"] == F.lit(src)), F.lit(1))["raw"]

    raw_key = F.struct(*[raw_name_of(src).alias(target) for target, src in wanted.items()])
    # A report with repeated raw keys, or (in an ambiguous document) two names
    # cleaning to one column, makes the whole document ambiguous: no rows.
    repeated = F.exists(reports, lambda rep: F.size(F.array_distinct(F.map_keys(rep))) < F.size(rep))
    collides = F.when(ambiguous, F.exists(reports, lambda rep: _collides(rep))).otherwise(repeated)
    docs = evaluate_once(docs.filter(~collides), ambiguous.alias("_ambiguous"), raw_key.alias("_raw"))
    rows = docs.select(
        "response_id",
        "fetched_at",
        "landed_at",
        *keep,
        "_ambiguous",
        "_raw",
        "doc_symbol",
        F.posexplode(column).alias("report_index", "r"),
    )
    rows = evaluate_once(rows, F.when(F.col("_ambiguous"), _cleaned(F.col("r"))).alias("_m"))

    def value(target: str) -> Column:
        by_raw = F.col("r")[F.col("_raw")[target]]
        return F.when(F.col("_ambiguous"), F.col("_m")[wanted[target]]).otherwise(by_raw)

    # One expression types all numbers of a report: much faster than one for each column,
    # which makes the generated code very long.
    numbers = F.transform(F.array(*[value(c) for c in measure_cols]), coerce_decimal)
    rows = evaluate_once(
        rows, value("fiscaldateending").alias("_period"), value("reportedcurrency").alias("_currency"), numbers.alias("_numbers")
    )
    return rows.select(
        "response_id",
        F.col("report_index").cast("int").alias("report_index"),
        "fetched_at",
        "landed_at",
        *keep,
        null_sentinel(F.col("doc_symbol")).alias("symbol"),
        null_sentinel(F.col("_period")).alias("fiscaldateending"),
        null_sentinel(F.col("_currency")).alias("reportedcurrency"),
        *[F.col("_numbers")[i].alias(c) for i, c in enumerate(measure_cols)],
    )


def typed_income_reports(parsed: DataFrame) -> DataFrame:
    """Quarterly income reports typed as the raw income table, one row per report."""
    return (
        typed_statement_reports(parsed, S.ENDPOINT_INCOME)
        .drop("landed_at")
        .dropDuplicates(["response_id", "report_index"])
    )


def sanitize_field_names(parsed: DataFrame) -> DataFrame:
    """Every field name of usable documents with its cleaned column name.

    Profile documents contribute their top-level keys; statement documents
    the keys of every annual and quarterly report.  ``collides`` is true when
    in some object another name cleans to the same column name.
    """
    ok = usable(parsed)
    objects = F.when(
        F.col("endpoint") == S.ENDPOINT_OVERVIEW, F.array(F.col("doc"))
    ).otherwise(F.concat(F.coalesce("annual_reports", F.array()), F.coalesce("reports", F.array())))

    def name_flags(keys: Column) -> Column:
        cleaned = F.transform(keys, clean_name_col)
        # Collisions are rare: flag single keys only inside an object that has one.
        object_collides = F.size(F.array_distinct(cleaned)) < F.size(keys)
        return F.when(
            object_collides,
            F.transform(
                keys,
                lambda k: F.named_struct(
                    F.lit("raw_name"), k,
                    F.lit("collides"),
                    F.size(F.filter(keys, lambda k2: clean_name_col(k2) == clean_name_col(k))) > 1,
                ),
            ),
        ).otherwise(
            F.transform(keys, lambda k: F.named_struct(F.lit("raw_name"), k, F.lit("collides"), F.lit(False)))
        )

    # Documents mostly have the same few key sets, so documents are counted by key sets, and
    # names are cleaned and flagged once for each of these instead of once for each document.
    key_sets = F.array_distinct(F.transform(objects, lambda m: F.map_keys(m)))
    documents = ok.select("response_id", "endpoint", key_sets.alias("key_sets")).distinct()
    counted = documents.groupBy("endpoint", "key_sets").agg(F.count("response_id").alias("n"))
    names = F.array_distinct(F.flatten(F.transform("key_sets", name_flags)))
    per_name = counted.select("endpoint", "key_sets", "n", F.explode(names).alias("name"))
    # A name that collides in only some objects of a document is listed twice there, but counts once.
    per_name = per_name.groupBy("endpoint", "key_sets", "n", F.col("name.raw_name").alias("raw_name")).agg(
        F.bool_or("name.collides").alias("collides")
    )
    return per_name.groupBy("endpoint", "raw_name").agg(
        F.sum("n").alias("n_documents"), F.bool_or("collides").alias("collides")
    ).select(
        "endpoint", "raw_name", clean_name_col(F.col("raw_name")).alias("clean_name"), "n_documents", "collides"
    )


def coerce_numeric_values(parsed: DataFrame) -> DataFrame:
    """Every distinct raw measure text of income reports with its decimal value."""
    rows = _statement_reports(parsed, [S.ENDPOINT_INCOME])
    texts = rows.select(
        F.explode(
            F.map_values(
                F.map_filter("report", lambda k, v: ~k.isin("fiscalDateEnding", "reportedCurrency"))
            )
        ).alias("raw_text")
    ).filter(F.col("raw_text").isNotNull())
    return texts.distinct().select("raw_text", coerce_decimal(F.col("raw_text")).alias("value"))


def profile_field_drift(parsed: DataFrame) -> DataFrame:
    """Which top-level profile keys appear, how often, and when first and last.

    Each document contributes its distinct keys plus one marker row, so the
    number of documents comes out of the same aggregate. Its result, one row
    per distinct key, is checkpointed, as the total is read from it as well.
    """
    docs = usable(parsed, [S.ENDPOINT_OVERVIEW]).select(
        "response_id", "fetched_at", F.map_keys("doc").alias("keys")
    ).dropDuplicates(["response_id"])
    marked = docs.select(
        "fetched_at",
        F.explode(
            F.concat(
                F.transform(F.array_distinct("keys"), lambda k: F.named_struct(F.lit("k"), k, F.lit("doc"), F.lit(False))),
                F.array(F.named_struct(F.lit("k"), F.lit(None).cast("string"), F.lit("doc"), F.lit(True))),
            )
        ).alias("e"),
    )
    per_key = marked.groupBy(F.col("e.k").alias("raw_key"), F.col("e.doc").alias("_marker")).agg(
        F.count("*").alias("n_documents"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    counted = per_key.checkpoint()
    total = counted.filter("_marker").select("n_documents").scalar()
    return counted.filter("NOT _marker").select(
        "raw_key",
        "n_documents",
        (F.col("n_documents") / total).alias("share"),
        "first_seen",
        "last_seen",
        F.col("raw_key").isin(*S.PROFILE_DOCUMENT_FIELDS).alias("expected"),
    )
