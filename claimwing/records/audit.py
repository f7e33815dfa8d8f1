"""Audits of the raw records: counts per carrier and cleaning rule, rejected records and duplicate flights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwing.config import LOW_COST_CARRIERS
from claimwing.functions.calendar import parse_date
from claimwing.functions.claims import is_eligible
from claimwing.functions.numeric import nan_to_null, percent, ratio_or_zero, sum_or_zero
from claimwing.operators.lookup import Lookup
from claimwing.records.cleaning import (
    CARRIER,
    DUPLICATE,
    FLIGHT_KEY,
    RULES,
    record_rejection_reason,
    flight_rejection_reason,
    is_kept_carrier,
    with_parsed_date,
)
from claimwing.session import materialize
from claimwing.sources.deliveries import is_csv_name, missing_required

# Number of 64-bit words in the duplicate-flight bitmap. Caps the broadcast size regardless of the flight count.
_BITMAP_WORDS = 2**19


def compute_carrier_retention(
    flights: DataFrame, carriers: Sequence[str] = LOW_COST_CARRIERS
) -> DataFrame:
    """Count the records per carrier code, with their share of all records and of those retained by the filter."""
    n_flights = F.col("n_flights")
    counts = materialize(
        flights.groupBy("airline_code").agg(F.count("*").alias("n_flights"))
    )
    n_total, n_retained = counts.agg(
        F.sum(n_flights), F.sum(F.when(is_kept_carrier(carriers), n_flights))
    ).first()
    return counts.filter(F.col("airline_code").isNotNull()).withColumns(
        {
            "is_kept": is_kept_carrier(carriers),
            "pct_of_all": percent(n_flights, F.lit(n_total)),
            "pct_of_kept": F.when(
                is_kept_carrier(carriers), percent(n_flights, F.lit(n_retained))
            ),
        }
    )


def compute_rule_funnel(
    flights: DataFrame, carriers: Sequence[str] = LOW_COST_CARRIERS
) -> DataFrame:
    """Count the input, removed and output rows for each cleaning rule in a single pass.

    Rows that fail record-level validation are partially aggregated to one row per rule and task, so only the keys
    of operated flights are shuffled.
    """
    record_reason = F.col("early_fault")
    flight_rule_no = F.col("late_fault")
    n = F.col("n")
    groups = (
        _with_validation_results(flights, carriers)
        .groupBy("early_fault", "flight")
        .agg(
            F.count("*").alias("n"),
            F.min_by(
                _get_rule_index(flight_rejection_reason(flights)), "record_id"
            ).alias("late_fault"),
        )
    )
    removed_counts = []
    for rule_no, rule in enumerate(RULES, start=1):
        removed_per_flight = (
            n - 1 if rule == DUPLICATE else F.when(flight_rule_no == rule_no, 1)
        )
        removed_counts.append(
            sum_or_zero(
                F.when(record_reason == rule, n).when(
                    record_reason.isNull(), removed_per_flight
                )
            ).alias(rule)
        )
    totals = groups.agg(sum_or_zero(n).alias("n_records"), *removed_counts)

    steps, rows_in = [], F.col("n_records")
    for rule_no, rule in enumerate(RULES, start=1):
        steps.append(
            F.struct(
                F.lit(rule).alias("rule_name"),
                F.lit(rule_no).alias("rule_no"),
                rows_in.alias("rows_in"),
                F.col(rule).alias("rows_removed"),
                (rows_in - F.col(rule)).alias("rows_out"),
                ratio_or_zero(F.col(rule) * 100.0, rows_in).alias("removed_pct"),
            )
        )
        rows_in -= F.col(rule)
    return totals.select(F.inline(F.array(*steps)))


def find_rejected_records(
    flights: DataFrame, carriers: Sequence[str] = LOW_COST_CARRIERS
) -> DataFrame:
    """Return the full records that cleaning rejects, with a `reason` and, for duplicates, `duplicate_of`.

    Only the small share of flights with multiple records needs a lookup of the first record. Records that are known
    to be unique, or that fail record-level validation, are never shuffled.
    """
    validated = _flag_duplicate_candidates(_with_validation_results(flights, carriers))
    candidates = validated.filter("may_repeat")
    non_candidates = validated.filter(~F.col("may_repeat"))
    key_counts = candidates.groupBy("flight").agg(
        F.min("record_id").alias("first_record_id"), F.count("*").alias("n")
    )
    duplicate_lookup = Lookup.measure(
        materialize(key_counts.filter(F.col("n") > 1).drop("n"))
    )

    is_duplicate = F.col("record_id") > F.col("first_record_id")
    reason = F.coalesce(
        "early_fault", F.when(is_duplicate, DUPLICATE), flight_rejection_reason(flights)
    )
    return (
        duplicate_lookup.attach(candidates, ["flight"], spread_by="record_id")
        .unionByName(non_candidates, allowMissingColumns=True)
        .withColumns(
            {
                "reason": reason,
                "duplicate_of": F.when(is_duplicate, F.col("first_record_id")),
            }
        )
        .filter(F.col("reason").isNotNull())
        .drop("early_fault", "flight", "may_repeat", "first_record_id")
    )


def find_duplicate_flights(flights: DataFrame) -> DataFrame:
    """Summarise each flight with multiple records and flag conflicts in compensation eligibility."""
    delay = nan_to_null("delay_minutes")
    by_flight = with_parsed_date(flights).groupBy(*FLIGHT_KEY)
    summaries = by_flight.agg(
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
        F.count("*").alias("n_filings"),
        F.count_distinct(delay).alias("n_distinct_delays"),
        F.min(delay).alias("min_delay"),
        F.max(delay).alias("max_delay"),
        (~is_eligible(F.min(delay)).eqNullSafe(is_eligible(F.max(delay)))).alias(
            "eligibility_differs"
        ),
    )
    return summaries.filter(F.col("n_filings") > 1).drop(*FLIGHT_KEY)


def check_archived_files(archive: DataFrame) -> DataFrame:
    """Validate the name and header of each file in a line archive, and flag the largest accepted file."""
    line_text = F.col("line_text")
    file_stats = archive.groupBy("file_name").agg(
        F.min_by(line_text, "line_id").alias("header"),
        F.count_if(line_text != "").alias("n_lines"),
        F.sum(F.octet_length(line_text) + 1).alias("n_bytes"),
    )
    file_checks = file_stats.select(
        "file_name",
        is_csv_name(F.col("file_name")).alias("is_csv"),
        (F.col("n_lines") - (F.col("header") != "").cast("int")).alias("n_data_lines"),
        "n_bytes",
        missing_required(F.col("header")).alias("missing_required"),
    )
    file_checks = materialize(
        file_checks.withColumn(
            "accepted", F.col("is_csv") & (F.col("missing_required") == "")
        )
    )
    largest_file = (
        file_checks.filter("accepted")
        .orderBy(F.desc("n_bytes"), "file_name")
        .limit(1)
        .select("file_name")
    )
    return file_checks.withColumn(
        "is_largest", F.col("file_name").eqNullSafe(largest_file.scalar())
    )


def _with_validation_results(flights: DataFrame, carriers: Sequence[str]) -> DataFrame:
    """Add the record-level rejection reason as `early_fault` and, where there is none, the `flight` key struct."""
    record_reason = F.when(
        is_kept_carrier(carriers), record_rejection_reason(flights)
    ).otherwise(CARRIER)
    flight_key = F.struct(*FLIGHT_KEY).withField(
        "flight_date", parse_date(F.col("flight_date"))
    )
    return flights.withColumn("early_fault", record_reason).withColumn(
        "flight", F.when(F.isnull("early_fault"), flight_key)
    )


def _flag_duplicate_candidates(validated: DataFrame) -> DataFrame:
    """Add `may_repeat`, which is true for every record with a duplicate flight key, plus a few false positives.

    Only the flight key hashes are shuffled. Each hash that occurs more than once sets a bit in a bitmap.
    """
    is_valid = F.isnull("early_fault")
    flight_hash = F.col("_flight_hash")
    hashed = validated.withColumn("_flight_hash", F.xxhash64("flight"))
    word_index = F.pmod(F.shiftright(flight_hash, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(_flight_hash & 63))")
    duplicate_hashes = (
        hashed.filter(is_valid).groupBy(flight_hash).count().filter(F.col("count") > 1)
    )
    bitmap = materialize(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    is_candidate = is_valid & F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    joined = hashed.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    return joined.withColumn("may_repeat", is_candidate).drop(
        "_flight_hash", "_word", "_bits"
    )


def _get_rule_index(rule: Column) -> Column:
    """Return the rule's 1-based index. Unlike a string name, an integer allows hash aggregation and avoids a sort."""
    return F.array_position(F.lit(list(RULES)), rule)
