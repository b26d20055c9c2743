"""Dashboard selections: which vendors, payments and passenger counts a report covers."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.rules import DEFAULT_RULES
from tripflow.sources.code_tables import VENDOR_LABELS


@dataclass(frozen=True)
class Selection:
    """A report selection over the clean trip table.

    ``payments=None`` means any payment, while an empty tuple matches no row.  Labels
    compare exactly, so a label that no trip carries simply matches nothing.
    """

    vendors: tuple[str, ...] = tuple(VENDOR_LABELS)
    payments: tuple[str, ...] | None = ("Credit card", "Cash")
    passengers: tuple[int, int] = (1, 2)

    def predicate(self, with_payment: bool = True) -> Column:
        """One ``Column`` predicate; ``with_payment=False`` ignores the payment choice."""
        cond = _label_in("vendor", self.vendors)
        if with_payment and self.payments is not None:
            cond = cond & _label_in("payment", self.payments)
        low, high = self.passengers
        return cond & F.col("passenger_count").between(low, high)

    def without_payment(self) -> "Selection":
        return Selection(self.vendors, None, self.passengers)


def _label_in(col: str, labels: tuple[str, ...]) -> Column:
    if not labels:
        return F.lit(False)
    return F.col(col).isin(list(labels))


DEFAULT_SELECTION = Selection()


def selection_filter(df: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Clean rows inside a selection."""
    return df.where(selection.predicate())


def selection_any_payment(df: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Clean rows inside a selection's vendors and passenger range, any payment."""
    return df.where(selection.predicate(with_payment=False))


# Many submitted selections at once ---------------------------------------------------------
#
# A clean row's match with a selection depends only on its vendor, payment and passenger
# count, and clean rows carry only the known labels and the passenger counts that the cleaning
# rules allow (1 to 4 by default).  Intersecting a request with those values therefore changes
# no match, and by default leaves at most
# 2^2 vendor sets x 2^6 payment sets x 11 passenger ranges distinct selections, however
# many requests arrive.  Reports are computed once per distinct selection over a
# trip cube of bounded size, then handed to each request by a broadcast join.

MAX_SELECTIONS = 4 * 64 * 11


def canonical_selection(
    requests: DataFrame,
    vendor_labels: list[str],
    payment_labels: list[str],
    passengers: tuple[int, int] = DEFAULT_RULES.passengers,
    with_payment: bool = True,
) -> DataFrame:
    """Add a request's selection reduced to canonical form, row by row.

    Adds ``sel_vendors``, ``sel_payments`` (sorted, known labels only; a NULL payment list
    means every payment), ``sel_low``, ``sel_high`` (clipped to the passenger range) and
    ``sel``, a text key of the four.  Works on batch and streaming DataFrames alike.
    """
    low_bound, high_bound = passengers
    known_v = F.array(*[F.lit(v) for v in vendor_labels])
    known_p = F.array(*[F.lit(p) for p in payment_labels])
    vendors = F.array_sort(F.array_intersect(F.coalesce(F.col("vendors"), F.array().cast("array<string>")), known_v))
    if with_payment:
        payments = F.when(F.col("payments").isNull(), F.array_sort(known_p)).otherwise(
            F.array_sort(F.array_intersect(F.col("payments"), known_p))
        )
    else:
        payments = F.array_sort(known_p)
    # A missing bound matches nothing, as a SQL range test with NULL would.
    missing = F.col("passenger_low").isNull() | F.col("passenger_high").isNull()
    low = F.when(missing, F.lit(high_bound + 1)).otherwise(F.greatest(F.col("passenger_low"), F.lit(low_bound)))
    high = F.when(missing, F.lit(low_bound)).otherwise(F.least(F.col("passenger_high"), F.lit(high_bound)))
    reqs = requests.select("request_id", vendors.alias("sel_vendors"), payments.alias("sel_payments"),
                           low.alias("sel_low"), high.alias("sel_high"))
    key = F.to_json(F.struct("sel_vendors", "sel_payments", "sel_low", "sel_high"))
    return reqs.withColumn("sel", key)


def normalize_requests(
    requests: DataFrame,
    vendor_labels: list[str],
    payment_labels: list[str],
    passengers: tuple[int, int] = DEFAULT_RULES.passengers,
    with_payment: bool = True,
) -> DataFrame:
    """One row per distinct ``request_id`` with its canonical selection (see
    ``canonical_selection``).  Repeated rows of one request collapse with a partial
    aggregation, so a request resubmitted very often is reduced before the shuffle."""
    reqs = requests.groupBy("request_id").agg(
        F.first("vendors").alias("vendors"),
        F.first("payments").alias("payments"),
        F.first("passenger_low").alias("passenger_low"),
        F.first("passenger_high").alias("passenger_high"),
    )
    return canonical_selection(reqs, vendor_labels, payment_labels, passengers, with_payment)


def all_selections(
    spark,
    vendor_labels: list[str],
    payment_labels: list[str],
    passengers: tuple[int, int] = DEFAULT_RULES.passengers,
) -> DataFrame:
    """Every canonical selection that can match a row: each non-empty vendor set, each
    non-empty payment set and each passenger range (at most MAX_SELECTIONS rows)."""

    def subsets(labels: list[str]) -> list[list[str]]:
        return [list(c) for k in range(1, len(labels) + 1) for c in combinations(labels, k)]

    def literal_lists(lists: list[list[str]]):
        return F.array(*[F.array(*[F.lit(x) for x in item]) for item in lists])

    low_bound, high_bound = passengers
    ranges = [(lo, hi) for lo in range(low_bound, high_bound + 1) for hi in range(lo, high_bound + 1)]
    raw = (
        spark.range(1)
        .select(F.explode(literal_lists(subsets(vendor_labels))).alias("vendors"))
        .select("vendors", F.explode(literal_lists(subsets(payment_labels))).alias("payments"))
        .select(
            "vendors",
            "payments",
            F.inline(F.array(*[F.struct(F.lit(lo).alias("passenger_low"), F.lit(hi).alias("passenger_high"))
                               for lo, hi in ranges])),
        )
        .withColumn("request_id", F.lit(None).cast("long"))
    )
    return canonical_selection(raw, vendor_labels, payment_labels, passengers).drop("request_id")


def selection_cells(selections: DataFrame) -> DataFrame:
    """Each distinct selection key exploded to the ``(vendor, payment, passenger_count)``
    cells it matches; an empty selection yields no cells."""
    distinct = selections.select("sel", "sel_vendors", "sel_payments", "sel_low", "sel_high").dropDuplicates(["sel"])
    return (
        distinct.withColumn("vendor", F.explode("sel_vendors"))
        .withColumn("payment", F.explode("sel_payments"))
        .withColumn(
            "passenger_count",
            F.explode(
                F.when(F.col("sel_low") <= F.col("sel_high"), F.sequence("sel_low", "sel_high")).otherwise(
                    F.array().cast("array<int>")
                )
            ),
        )
        .select("sel", "vendor", "payment", "passenger_count")
    )
