"""Circulation analytics: monthly and per-author circulation, rankings, durations,
late-return rates, revenue, shared addresses and member statements, plus the
approximate dashboards.

Aggregations are written so Spark can pre-aggregate on the map side: a hot member
or item contributes one partial row per task to the shuffle, not all its loans.
Exact medians use ``percentile_disc``, whose buffer is a map of distinct values
to counts (days on loan take few distinct values), so a type holding a large share
of all loans still aggregates partially. Distinct borrower counts in the dashboards
use HyperLogLog++ sketches, which merge across tasks in fixed memory, with an exact
count for groups too small for a sketch to meet the tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.clock import DEFAULT_AS_OF, as_of_date, date_before
from lendwise.functions.money import DEFAULT_RATE, days_late, money, rate_literal, recalculated_fee, sum_money
from lendwise.operators.dedup import distinct_loans
from lendwise.operators.ranking import top_k
from lendwise.sources.tables import Tables


def _typed_loans(loans: DataFrame, items: DataFrame, item_types: DataFrame) -> DataFrame:
    """Loans with their item's type name; loans of unknown items or types drop out."""
    return loans.join(items.select("item_id", "type_id"), "item_id").join(
        item_types.select("type_id", "item_type"), "type_id"
    )


def monthly_circulation_by_type(loans, items, item_types) -> DataFrame:
    """Distinct loans and borrowers per calendar month of start and item type."""
    typed = _typed_loans(distinct_loans(loans.select("loan_id", "member_id", "item_id", "loan_start")), items, item_types)
    return typed.groupBy(F.trunc("loan_start", "month").alias("month"), "item_type").agg(
        F.count(F.lit(1)).alias("loans"), F.count_distinct("member_id").alias("borrowers")
    )


def approx_distinct_borrowers(loans, items, item_types, log_entries: int = 14) -> DataFrame:
    """Estimated distinct borrowers per month and item type.

    Every group gets a theta sketch of up to 2^``log_entries`` entries, merged across
    tasks in fixed memory. It counts exactly until it is full, and within about one
    percent beyond. A repeated loan row names the same borrower, so copies need no
    collapsing.
    """
    typed = _typed_loans(loans.select("member_id", "item_id", "loan_start"), items, item_types)
    return typed.groupBy(F.trunc("loan_start", "month").alias("month"), "item_type").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("member_id", log_entries)).cast("long").alias("borrowers_estimate")
    )


def author_circulation(authors, items, loans) -> DataFrame:
    """Per author: catalogue items, distinct loans of those items, distinct borrowers."""
    item_counts = items.groupBy("author_id").agg(F.count(F.lit(1)).alias("items"))
    lent = (
        distinct_loans(loans.select("loan_id", "member_id", "item_id"))
        .join(items.select("item_id", "author_id"), "item_id")
        .groupBy("author_id")
        .agg(F.count(F.lit(1)).alias("loans"), F.count_distinct("member_id").alias("borrowers"))
    )
    zero = F.lit(0).cast("long")
    return (
        authors.join(item_counts, "author_id", "left")
        .join(lent, "author_id", "left")
        .select(
            "author_id",
            "author_first_name",
            "author_last_name",
            F.coalesce("items", zero).alias("items"),
            F.coalesce("loans", zero).alias("loans"),
            F.coalesce("borrowers", zero).alias("borrowers"),
        )
    )


def top_titles_by_loans(loans, items, k: int = 10) -> DataFrame:
    """The ``k`` most borrowed catalogue items (ties: smaller item id first)."""
    counts = distinct_loans(loans.select("loan_id", "item_id")).groupBy("item_id").agg(F.count(F.lit(1)).alias("loans"))
    known = counts.join(items.select("item_id", "title"), "item_id")
    ranked = top_k(known, k, [F.col("loans").desc(), F.col("item_id").asc()])
    return ranked.select("rank", "item_id", "title", "loans")


def top_borrowers(loans, members, k: int = 10) -> DataFrame:
    """The ``k`` member ids with most distinct loans; unknown members still rank."""
    counts = (
        distinct_loans(loans.select("loan_id", "member_id"))
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    ranked = top_k(counts, k, [F.col("loans").desc(), F.col("member_id").asc()])
    return ranked.join(members.select("member_id", "first_name", "last_name"), "member_id", "left").select(
        "rank", "member_id", "first_name", "last_name", "loans"
    )


def payment_revenue_by_month(payment) -> DataFrame:
    """Payments and money received per calendar month and normalised method."""
    return payment.groupBy(
        F.trunc("payment_date", "month").alias("month"), F.upper(F.trim(F.col("method"))).alias("method")
    ).agg(F.count(F.lit(1)).alias("payments"), sum_money("amount_paid").alias("amount"))


def _returned_days(loans, items, item_types) -> DataFrame:
    returned = distinct_loans(
        loans.filter(F.col("loan_end").isNotNull() & (F.col("loan_end") >= F.col("loan_start"))).select(
            "loan_id", "item_id", "loan_start", "loan_end"
        )
    )
    return _typed_loans(returned, items, item_types).withColumn(
        "days", F.datediff("loan_end", "loan_start").cast("int")
    )


def loan_duration_stats(loans, items, item_types) -> DataFrame:
    """Exact statistics of days on loan per item type, over returned loans.

    ``median_days`` is the smallest value d with at least half the loans at most d.
    """
    return (
        _returned_days(loans, items, item_types)
        .groupBy("item_type")
        .agg(
            F.count(F.lit(1)).alias("returned"),
            F.avg("days").cast("double").alias("mean_days"),
            F.min("days").alias("min_days"),
            F.max("days").alias("max_days"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"),
        )
    )


def approx_loan_duration_quantiles(loans, items, item_types, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of days on loan per item type.

    ``percentile_approx`` keeps a mergeable quantile summary per group; the rank
    error is at most ``returned / accuracy``.
    """
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return (
        _returned_days(loans, items, item_types)
        .groupBy("item_type")
        .agg(F.count(F.lit(1)).alias("returned"), q.alias("q"))
        .select(
            "item_type",
            "returned",
            F.col("q")[0].cast("int").alias("p50_days"),
            F.col("q")[1].cast("int").alias("p90_days"),
            F.col("q")[2].cast("int").alias("p99_days"),
        )
    )


def approx_popular_items(loans, share: float = 0.01) -> DataFrame:
    """Items that account for at least ``share`` of all distinct loans.

    Counts come from a map-side-combined aggregation, so every reported count is
    exact (well within the tolerance of a heavy-hitter report) and no item above
    the threshold can be missed. The total is a scalar subquery over the same
    counts, so one plan computes both and the counting shuffle is reused.
    """
    counts = distinct_loans(loans.select("loan_id", "item_id")).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("loans_estimate")
    )
    total = counts.agg(F.coalesce(F.sum("loans_estimate"), F.lit(0)))
    return counts.filter(F.col("loans_estimate") >= F.lit(share) * total.scalar()).select(
        "item_id", F.col("loans_estimate").cast("long").alias("loans_estimate")
    )


def late_return_rate(loans) -> DataFrame:
    """Share of returned loans that came back after their due date, per year due."""
    returned = distinct_loans(loans.filter(F.col("loan_end").isNotNull()).select("loan_id", "loan_due", "loan_end"))
    late = (F.col("loan_end") > F.col("loan_due")).cast("long")
    return (
        returned.groupBy(F.year("loan_due").alias("year"))
        .agg(F.count(F.lit(1)).alias("returned"), F.sum(late).alias("late"))
        .withColumn("late_rate", (F.col("late") / F.col("returned")).cast("double"))
    )


def shared_address_members(members, addresses) -> DataFrame:
    """Addresses held by two or more current members, with their ids ascending.

    The id list of an address is built by a partial aggregation; one list holds all
    members of one address, so a single address shared by a huge number of members
    makes one large row.
    """
    shared = (
        members.groupBy("address_id")
        .agg(F.count(F.lit(1)).alias("members"), F.array_sort(F.collect_list("member_id")).alias("member_ids"))
        .filter(F.col("members") >= 2)
    )
    return shared.join(addresses.select("address_id", "postcode"), "address_id", "left").select(
        "address_id", "postcode", "members", "member_ids"
    )


def member_account_statement(members, loans, payment, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE) -> DataFrame:
    """Per current member: loans, loans still out, fees owed, total paid, balance."""
    priced = distinct_loans(loans.select("loan_id", "member_id", "loan_start", "loan_due", "loan_end", "overdue_fee"))
    priced = priced.withColumn("fee", recalculated_fee(rate))
    loan_stats = priced.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count(F.when(F.col("loan_end").isNull(), F.lit(1))).alias("open_loans"),
        sum_money(F.when(date_before("loan_end", as_of), F.col("fee"))).alias("total_fine"),
    )
    paid = payment.groupBy("member_id").agg(sum_money("amount_paid").alias("amount_paid"))
    zero = F.lit(0).cast("long")
    stmt = (
        members.select("member_id")
        .join(loan_stats, "member_id", "left")
        .join(paid, "member_id", "left")
        .select(
            "member_id",
            F.coalesce("loans", zero).alias("loans"),
            F.coalesce("open_loans", zero).alias("open_loans"),
            money(F.coalesce("total_fine", F.lit(0))).alias("total_fine"),
            money(F.coalesce("amount_paid", F.lit(0))).alias("amount_paid"),
        )
    )
    return stmt.withColumn("balance", money(F.col("total_fine") - F.col("amount_paid")))


# Age buckets of overdue loans: (order, first day overdue, last day overdue or None, label).
AGING_BUCKETS = [
    (1, 1, 7, "1-7 days"),
    (2, 8, 30, "8-30 days"),
    (3, 31, 90, "31-90 days"),
    (4, 91, 365, "91-365 days"),
    (5, 366, None, "over 365 days"),
]


def _aging_bucket(days: F.Column) -> F.Column:
    """The order of the age bucket a days-overdue value falls in."""
    out = None
    for order, low, high, _ in AGING_BUCKETS:
        hit = days >= low if high is None else days.between(low, high)
        out = F.when(hit, F.lit(order)) if out is None else out.when(hit, F.lit(order))
    return out


def overdue_aging(loans, items, item_types, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE) -> DataFrame:
    """Open loans past due at ``as_of``'s date, per item type and age bucket, with the
    oldest due date and the fees accrued so far (``rate`` per day overdue).

    Loans are first counted per item and bucket (partial on the map side), so the
    join with the catalogue takes one row per item and bucket however many overdue
    loans a popular item has. Loans of unknown items or types are kept under a null
    item type, so the buckets add up to every overdue loan.
    """
    day = as_of_date(as_of)
    late = distinct_loans(
        loans.filter(
            F.col("loan_end").isNull() & (F.col("loan_start") <= F.lit(day)) & (F.col("loan_due") < F.lit(day))
        ).select("loan_id", "item_id", "loan_due")
    )
    days = F.datediff(F.lit(day), F.col("loan_due"))
    per_item = late.groupBy("item_id", _aging_bucket(days).alias("bucket_order")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(days.cast("long")).alias("days_overdue"),
        F.min("loan_due").alias("oldest_due"),
    )
    typed = per_item.join(items.select("item_id", "type_id"), "item_id", "left").join(
        item_types.select("type_id", "item_type"), "type_id", "left"
    )
    labels = F.create_map(*[F.lit(x) for b in AGING_BUCKETS for x in (b[0], b[3])])
    return (
        typed.groupBy("item_type", "bucket_order")
        .agg(
            F.sum("loans").cast("long").alias("loans"),
            F.sum("days_overdue").alias("days_overdue"),
            F.min("oldest_due").alias("oldest_due"),
        )
        .select(
            "item_type",
            "bucket_order",
            labels[F.col("bucket_order")].alias("aging_bucket"),
            "loans",
            "oldest_due",
            money(F.col("days_overdue").cast("decimal(20,0)") * rate_literal(rate)).alias("accrued_fee"),
        )
    )


def never_borrowed_items(items, loans, item_types, authors) -> DataFrame:
    """Catalogue items no loan has ever named, with type and author, for stock review.

    The loans are reduced to their distinct item ids before the anti-join (partial
    on the map side), so a heavily borrowed item costs one row per task, not all
    its loans. Items with an unknown type or author are still listed.
    """
    lent = loans.select("item_id").filter(F.col("item_id").isNotNull()).distinct()
    return (
        items.select("item_id", "title", "type_id", "author_id", "date_added", "current_status")
        .join(lent, "item_id", "left_anti")
        .join(item_types.select("type_id", "item_type"), "type_id", "left")
        .join(authors.select("author_id", "author_first_name", "author_last_name"), "author_id", "left")
        .select(
            "item_id",
            "title",
            "item_type",
            "author_first_name",
            "author_last_name",
            "date_added",
            "current_status",
        )
    )


def author_late_return_rate(authors, items, loans) -> DataFrame:
    """Per author with returned loans: returned loans of their items, how many came
    back after the due date, and that share.

    Loans are counted per item first (partial on the map side), so the join with
    the catalogue takes one row per item however often it was borrowed.
    """
    returned = distinct_loans(
        loans.filter(F.col("loan_end").isNotNull()).select("loan_id", "item_id", "loan_due", "loan_end")
    )
    per_item = returned.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("returned"), F.sum((F.col("loan_end") > F.col("loan_due")).cast("long")).alias("late")
    )
    per_author = (
        per_item.join(items.select("item_id", "author_id"), "item_id")
        .groupBy("author_id")
        .agg(F.sum("returned").cast("long").alias("returned"), F.sum("late").cast("long").alias("late"))
    )
    return per_author.join(authors.select("author_id", "author_first_name", "author_last_name"), "author_id").select(
        "author_id",
        "author_first_name",
        "author_last_name",
        "returned",
        "late",
        (F.col("late") / F.col("returned")).cast("double").alias("late_rate"),
    )


def item_turnover(items, loans, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per catalogue item on the shelf at ``as_of``'s date: loans started by then and
    loans per year since the item was added (a day on the shelf counts at least once).

    Items never borrowed are included with zero loans, so the slowest movers show.
    Loans are counted per item before the join, so a popular item is one row.
    """
    day = as_of_date(as_of)
    lent = (
        distinct_loans(loans.filter(F.col("loan_start") <= F.lit(day)).select("loan_id", "item_id"))
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    shelf_days = F.greatest(F.datediff(F.lit(day), F.col("date_added")), F.lit(1))
    return (
        items.filter(F.col("date_added") <= F.lit(day))
        .select("item_id", "title", "date_added")
        .join(lent, "item_id", "left")
        .select(
            "item_id",
            "title",
            "date_added",
            shelf_days.cast("int").alias("days_on_shelf"),
            F.coalesce(F.col("loans"), F.lit(0)).cast("long").alias("loans"),
        )
        .withColumn("loans_per_year", (F.col("loans") * F.lit(365.0) / F.col("days_on_shelf")).cast("double"))
    )


def _quarter_number(c) -> F.Column:
    return F.year(c) * 4 + F.quarter(c)


def member_first_loan_cohorts(loans) -> DataFrame:
    """Borrowers grouped by the month of their first loan, with how many of them
    borrowed again in each later calendar quarter (offset 0 is the first quarter).

    A minimum and a set of quarters do not change when a loan row repeats, so no
    deduplication is needed. Both per-member aggregations are partial on the map
    side, and the join of the two per-member results is keyed by member id, so a
    very active member contributes one row per quarter, never all of their loans.
    """
    dated = loans.filter(F.col("member_id").isNotNull() & F.col("loan_start").isNotNull()).select(
        "member_id", "loan_start"
    )
    first = dated.groupBy("member_id").agg(F.min("loan_start").alias("first_loan"))
    active = dated.select("member_id", F.trunc("loan_start", "quarter").alias("quarter")).distinct()
    cohort = F.trunc("first_loan", "month")
    sizes = first.groupBy(cohort.alias("cohort_month")).agg(F.count(F.lit(1)).alias("members"))
    offsets = (
        active.join(first, "member_id")
        .select(
            cohort.alias("cohort_month"),
            (_quarter_number("quarter") - _quarter_number("first_loan")).alias("quarter_offset"),
        )
        .groupBy("cohort_month", "quarter_offset")
        .agg(F.count(F.lit(1)).alias("active_members"))
    )
    return offsets.join(sizes, "cohort_month").select(
        "cohort_month",
        F.col("quarter_offset").cast("int").alias("quarter_offset"),
        F.col("members").cast("long").alias("members"),
        F.col("active_members").cast("long").alias("active_members"),
        (F.col("active_members") / F.col("members")).cast("double").alias("retention"),
    )


def fee_waiver_candidates(loans, payment, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE, grace_days: int = 3) -> DataFrame:
    """Members who owe money only for loans returned at most ``grace_days`` late.

    Fees follow the fee rule and count for loans that ended before ``as_of``; a fee
    is "within grace" when its loan came back 1 to ``grace_days`` days late. A member
    is listed when their debt (fees minus everything paid) is above zero and none of
    their fees comes from a loan returned later than that. Both per-member sums are
    partial on the map side.
    """
    ended = distinct_loans(
        loans.filter(date_before("loan_end", as_of)).select(
            "loan_id", "member_id", "loan_start", "loan_due", "loan_end", "overdue_fee"
        )
    )
    fee = recalculated_fee(rate)
    beyond = days_late() > grace_days
    within = days_late().between(1, grace_days)
    fees = ended.groupBy("member_id").agg(
        sum_money(fee).alias("total_fine"),
        F.count(F.when((fee > 0) & within, F.lit(1))).alias("late_within_grace"),
        F.count(F.when((fee > 0) & beyond, F.lit(1))).alias("late_beyond_grace"),
    )
    paid = payment.groupBy("member_id").agg(sum_money("amount_paid").alias("amount_paid"))
    owed = fees.join(paid, "member_id", "left").select(
        "member_id",
        "late_within_grace",
        "late_beyond_grace",
        "total_fine",
        money(F.coalesce("amount_paid", F.lit(0))).alias("amount_paid"),
    )
    owed = owed.withColumn("outstanding_debt", money(F.col("total_fine") - F.col("amount_paid")))
    return owed.filter((F.col("outstanding_debt") > 0) & (F.col("late_beyond_grace") == 0)).select(
        "member_id",
        F.col("late_within_grace").cast("long").alias("late_within_grace"),
        "total_fine",
        "amount_paid",
        "outstanding_debt",
    )


def run_monthly_circulation_by_type(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return monthly_circulation_by_type(t.loans, t.catalogue_item, t.item_type)


def run_approx_distinct_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_distinct_borrowers(t.loans, t.catalogue_item, t.item_type)


def run_author_circulation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return author_circulation(t.author, t.catalogue_item, t.loans)


def run_top_titles_by_loans(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return top_titles_by_loans(t.loans, t.catalogue_item)


def run_top_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return top_borrowers(t.loans, t.members)


def run_payment_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return payment_revenue_by_month(Tables(spark, folder).payment)


def run_loan_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loan_duration_stats(t.loans, t.catalogue_item, t.item_type)


def run_approx_loan_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_loan_duration_quantiles(t.loans, t.catalogue_item, t.item_type)


def run_approx_popular_items(spark: SparkSession, folder: str) -> DataFrame:
    return approx_popular_items(Tables(spark, folder).loans)


def run_late_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    return late_return_rate(Tables(spark, folder).loans)


def run_shared_address_members(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return shared_address_members(t.members, t.member_address)


def run_member_account_statement(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE) -> DataFrame:
    t = Tables(spark, folder)
    return member_account_statement(t.members, t.loans, t.payment, as_of, rate)


def run_overdue_aging(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE) -> DataFrame:
    t = Tables(spark, folder)
    return overdue_aging(t.loans, t.catalogue_item, t.item_type, as_of, rate)


def run_never_borrowed_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return never_borrowed_items(t.catalogue_item, t.loans, t.item_type, t.author)


def run_author_late_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return author_late_return_rate(t.author, t.catalogue_item, t.loans)


def run_item_turnover(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return item_turnover(t.catalogue_item, t.loans, as_of)


def run_member_first_loan_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return member_first_loan_cohorts(Tables(spark, folder).loans)


def run_fee_waiver_candidates(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE) -> DataFrame:
    t = Tables(spark, folder)
    return fee_waiver_candidates(t.loans, t.payment, as_of, rate)
