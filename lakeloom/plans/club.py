"""Sports-club bookings: members, facilities and half-hour slot bookings.

The fact table is bookings; members and facilities are dimensions. Every
aggregate below groups with a map-side partial step, so the guest account
(about a third of all bookings) is reduced on each executor before the
shuffle. Facilities are a fixed nine-row table; members grow with the data,
so joins to them are left to adaptive execution, which broadcasts a side only
when its measured size is under the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.dates import date_series, in_period
from lakeloom.functions.text import concat_present
from lakeloom.operators import tables as T
from lakeloom.operators.hierarchy import reach
from lakeloom.operators.ranking import number_rows, running_count
from lakeloom.operators.relational import attach_scalar, top_groups_with_ties

MEMBER_COLUMNS = ["memid", "surname", "firstname", "address", "zipcode", "telephone", "recommendedby", "joindate"]
FACILITY_COLUMNS = ["facid", "name", "membercost", "guestcost", "initialoutlay", "monthlymaintenance"]
BOOKING_COLUMNS = ["bookid", "facid", "memid", "starttime", "slots"]

# Declared, all-nullable schemas of the three club tables (timestamps keep their time of day).
MEMBERS_SCHEMA = (
    "memid bigint, surname string, firstname string, address string, zipcode int, telephone string, "
    "recommendedby bigint, joindate timestamp_ntz"
)
FACILITIES_SCHEMA = (
    "facid bigint, name string, membercost decimal(18,4), guestcost decimal(18,4), "
    "initialoutlay decimal(18,4), monthlymaintenance decimal(18,4)"
)
BOOKINGS_SCHEMA = "bookid bigint, facid bigint, memid bigint, starttime timestamp_ntz, slots int"

# Length limits of the member table's text columns, in characters.
MEMBER_LENGTH_LIMITS = {"surname": 200, "firstname": 200, "address": 300, "telephone": 20}


def facility_slots(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("facid").agg(F.sum("slots").cast("bigint").alias("total_slots"))


def facility_slots_in_period(bookings: DataFrame, start: str, end: str) -> DataFrame:
    return facility_slots(bookings.where(in_period("starttime", start, end)))


def facility_monthly_slots(bookings: DataFrame, year: int) -> DataFrame:
    """Slots per (facility, month) of one calendar year; the year is a range filter pushed to the scan."""
    within = bookings.where(in_period("starttime", f"{year}-01-01 00:00:00", f"{year + 1}-01-01 00:00:00"))
    return within.groupBy("facid", F.month("starttime").alias("month")).agg(
        F.sum("slots").cast("bigint").alias("total_slots")
    )


def members_with_bookings(bookings: DataFrame) -> DataFrame:
    return bookings.agg(F.count_distinct("memid").cast("bigint").alias("members"))


def first_booking_since(members: DataFrame, bookings: DataFrame, start: str) -> DataFrame:
    """Each member's earliest booking at or after ``start``: aggregate first, then join the members."""
    firsts = (
        bookings.where(in_period("starttime", start))
        .groupBy("memid")
        .agg(F.min("starttime").alias("first_start"))
    )
    return members.select("memid", "surname", "firstname").join(firsts, "memid", "inner")


def members_with_total_count(members: DataFrame) -> DataFrame:
    out = attach_scalar(members.select("memid", "firstname", "surname"), F.count(F.lit(1)), "member_count", members)
    return out.withColumn("member_count", F.col("member_count").cast("bigint"))


def numbered_members(members: DataFrame) -> DataFrame:
    """Gap-free numbers by join date (NULL last), then memid; distributed over range partitions."""
    numbered = number_rows(
        members.select("memid", "firstname", "surname", "joindate"),
        [F.col("joindate").asc_nulls_last(), F.col("memid").asc()],
    )
    return numbered.select(F.col("row_number").cast("bigint"), "memid", "firstname", "surname")


def member_list_page(members: DataFrame, start: int, stop: int) -> DataFrame:
    """Members at positions [start, stop) of the list by surname, first name and id; positions count from 0.

    Positions come from the distributed numbering, so a page far down the
    list costs as much as the first.
    """
    order = [F.col("surname").asc_nulls_last(), F.col("firstname").asc_nulls_last(), F.col("memid").asc_nulls_last()]
    placed = running_count(members.select("memid", "surname", "firstname"), order, before="position", total="_members")
    page = placed.where((F.col("position") >= start) & (F.col("position") < stop))
    return page.select("position", "memid", "surname", "firstname")


def recommendation_reach(members: DataFrame) -> DataFrame:
    """Members each member brought in: directly, over any number of recommendations, and over how many at most."""
    reached = reach(members.select("memid", "recommendedby"))
    return reached.toDF("memid", "direct", "total", "levels")


def top_facilities(bookings: DataFrame) -> DataFrame:
    return top_groups_with_ties(bookings, "facid", "slots", "total_slots")


def formatted_names(members: DataFrame) -> DataFrame:
    return members.select("memid", F.concat(F.col("surname"), F.lit(", "), F.col("firstname")).alias("name"))


def phones_with_parentheses(members: DataFrame) -> DataFrame:
    return members.where(F.col("telephone").rlike(r"[()]")).select("memid", "telephone").orderBy("memid")


def members_by_initial(members: DataFrame) -> DataFrame:
    return members.groupBy(F.substring("surname", 1, 1).alias("letter")).agg(
        F.count(F.lit(1)).cast("bigint").alias("members")
    )


def bookings_by_month_number(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy(F.month("starttime").alias("month")).agg(F.count(F.lit(1)).cast("bigint").alias("bookings"))


def daily_booking_calendar(bookings: DataFrame, first: str, last: str) -> DataFrame:
    """One row per day from ``first`` to ``last``, zero-filled. The day list has one row per calendar day."""
    spark = bookings.sparkSession
    days = spark.range(1).select(F.explode(date_series(first, last)).alias("day"))
    end = F.date_add(F.to_date(F.lit(last)), 1)
    counts = (
        bookings.where((F.col("starttime") >= F.to_date(F.lit(first))) & (F.col("starttime") < end))
        .groupBy(F.to_date("starttime").alias("day"))
        .agg(F.count(F.lit(1)).alias("bookings"))
    )
    return days.join(counts, "day", "left").select(
        "day", F.coalesce(F.col("bookings"), F.lit(0)).cast("bigint").alias("bookings")
    )


def member_facility_pairs(
    members: DataFrame, facilities: DataFrame, bookings: DataFrame, text: str = "Court"
) -> DataFrame:
    """Distinct (member full name, facility name) for bookings of facilities whose name contains ``text``."""
    courts = facilities.where(F.col("name").contains(text)).select("facid", F.col("name").alias("facility"))
    who = members.select("memid", F.concat(F.col("firstname"), F.lit(" "), F.col("surname")).alias("member"))
    # Distinct (member, facility) ids first: the guest account's many bookings shrink to one row per court.
    ids = bookings.select("facid", "memid").distinct()
    pairs = ids.join(courts, "facid").join(who, "memid")
    return pairs.select("member", "facility").distinct()


def members_with_recommender(members: DataFrame) -> DataFrame:
    rec = members.select(
        F.col("memid").alias("_rec_id"), F.col("surname").alias("rec_surname"), F.col("firstname").alias("rec_firstname")
    )
    joined = members.join(rec, F.col("recommendedby") == F.col("_rec_id"), "left")
    return joined.select("memid", "surname", "firstname", "rec_surname", "rec_firstname").orderBy(
        F.col("surname").asc_nulls_last(), F.col("firstname").asc_nulls_last(), F.col("memid")
    )


def member_recommender_names(members: DataFrame) -> DataFrame:
    """Distinct (member, recommender) full names; the lookup is a left join on the recommender id."""
    full = F.concat(F.col("firstname"), F.lit(" "), F.col("surname"))
    rec = members.select(F.col("memid").alias("_rec_id"), full.alias("recommender"))
    joined = members.select(full.alias("member"), "recommendedby").join(
        rec, F.col("recommendedby") == F.col("_rec_id"), "left"
    )
    return joined.select("member", "recommender").distinct()


def recommenders(members: DataFrame) -> DataFrame:
    referenced = members.select(F.col("recommendedby").alias("memid")).where(F.col("memid").isNotNull())
    return (
        members.join(referenced, "memid", "left_semi")
        .select("firstname", "surname")
        .distinct()
        .orderBy("surname", "firstname")
    )


def recommendation_counts(members: DataFrame) -> DataFrame:
    return (
        members.where(F.col("recommendedby").isNotNull())
        .groupBy("recommendedby")
        .agg(F.count(F.lit(1)).cast("bigint").alias("recommendations"))
    )


def facility_monthly_profit(bookings: DataFrame, facilities: DataFrame) -> DataFrame:
    """Revenue and profit after maintenance per facility and month with any booking.

    Slots are summed per facility, month and kind of booker first; costs are
    applied to the sums. The guest account pays the guest price.
    """
    month = (F.year("starttime") * 100 + F.month("starttime")).cast("int")
    guest = F.coalesce(F.col("memid") == 0, F.lit(False))
    slots = bookings.groupBy("facid", month.alias("year_month")).agg(
        F.coalesce(F.sum(F.when(guest, F.col("slots"))), F.lit(0)).cast("decimal(19,0)").alias("guest_slots"),
        F.coalesce(F.sum(F.when(~guest, F.col("slots"))), F.lit(0)).cast("decimal(19,0)").alias("member_slots"),
    )
    months = bookings.agg(F.collect_set(month)).scalar()
    grid = facilities.withColumn("year_month", F.explode(months))
    revenue = F.col("guest_slots") * F.col("guestcost") + F.col("member_slots") * F.col("membercost")
    revenue = F.coalesce(revenue, F.lit(0)).cast("decimal(38,4)")
    joined = grid.join(slots, ["facid", "year_month"], "left").withColumn("revenue", revenue)
    profit = (F.col("revenue") - F.col("monthlymaintenance")).cast("decimal(38,4)")
    return joined.select("facid", "name", "year_month", "revenue", profit.alias("profit"))


def member_directory(members: DataFrame) -> DataFrame:
    """Each member's name and recommender as single texts; missing parts are left out with their separator."""
    known = members.select(F.col("memid").alias("recommendedby"), concat_present(" ", "firstname", "surname").alias("by"))
    joined = members.join(known, "recommendedby", "left")
    ordered = joined.orderBy(F.col("surname").asc_nulls_last(), F.col("firstname").asc_nulls_last(), "memid")
    return ordered.select(
        "memid", concat_present(", ", "surname", "firstname").alias("name"), F.coalesce("by", F.lit("")).alias("recommended_by")
    )


def cheap_facilities(facilities: DataFrame) -> DataFrame:
    """Member fee above 0 and below a fiftieth of upkeep, compared exactly as decimals."""
    return facilities.where(
        (F.col("membercost") > 0) & (F.col("membercost") * 50 < F.col("monthlymaintenance"))
    ).select("facid", "name", "membercost", "monthlymaintenance")


def facilities_by_name(facilities: DataFrame, text: str) -> DataFrame:
    return facilities.where(F.col("name").contains(text))


def facilities_by_prefix_any_case(facilities: DataFrame, prefix: str) -> DataFrame:
    return facilities.where(F.lower("name").startswith(prefix.lower())).select("facid", "name")


def facilities_in_list(facilities: DataFrame, ids: Sequence[int]) -> DataFrame:
    return facilities.where(F.col("facid").isin(list(ids)))


def members_joined_since(members: DataFrame, start: str) -> DataFrame:
    return members.where(in_period("joindate", start)).select("memid", "surname", "firstname", "joindate")


def names_union(members: DataFrame, facilities: DataFrame) -> DataFrame:
    return members.select("surname").union(facilities.select("name")).distinct()


def member_booking_times(members: DataFrame, bookings: DataFrame, firstname: str, surname: str) -> DataFrame:
    who = members.where((F.col("firstname") == firstname) & (F.col("surname") == surname)).select("memid")
    return bookings.join(who, "memid", "left_semi").select("bookid", "starttime")


def court_bookings_on_day(facilities: DataFrame, bookings: DataFrame, text: str, day: str) -> DataFrame:
    start = f"{day} 00:00:00"
    end = F.date_add(F.to_date(F.lit(day)), 1)
    within = bookings.where((F.col("starttime") >= F.lit(start).cast("timestamp_ntz")) & (F.col("starttime") < end))
    courts = facilities.where(F.col("name").contains(text)).select("facid", "name")
    return within.join(courts, "facid").select("bookid", "starttime", "name").orderBy("starttime", "name", "bookid")


# ------------------------------------------------------------- table changes


def constraint_report(members: DataFrame, facilities: DataFrame, bookings: DataFrame) -> DataFrame:
    return (
        T.check_table_constraints(
            members,
            "club_members",
            ["memid"],
            [c for c in MEMBER_COLUMNS if c != "recommendedby"],
            MEMBER_LENGTH_LIMITS,
        )
        .unionByName(T.check_table_constraints(facilities, "club_facilities", ["facid"], FACILITY_COLUMNS))
        .unionByName(T.check_table_constraints(bookings, "club_bookings", ["bookid"], BOOKING_COLUMNS))
    )


def foreign_key_report(
    members: DataFrame, facilities: DataFrame, bookings: DataFrame, hosts: DataFrame, usage: DataFrame
) -> DataFrame:
    return (
        T.check_foreign_key(bookings, members, "memid", "memid", "bookings_member")
        .unionByName(T.check_foreign_key(bookings, facilities, "facid", "facid", "bookings_facility"))
        .unionByName(T.check_foreign_key(members, members, "recommendedby", "memid", "members_recommender"))
        .unionByName(T.check_foreign_key(usage, hosts, "host_id", "id", "usage_host"))
    )


def delete_members_without_bookings(members: DataFrame, bookings: DataFrame, keep: Sequence[int] = (0,)) -> DataFrame:
    """Remove members with no booking (except ``keep``), refusing any that bookings refer to,
    and clear recommender pointers to the removed members."""
    doomed = members.join(bookings.select("memid"), "memid", "left_anti").where(~F.col("memid").isin(list(keep)))
    return T.delete_referenced(
        members, doomed.select("memid"), "memid", blockers=[(bookings, "memid")], set_null=["recommendedby"]
    )
