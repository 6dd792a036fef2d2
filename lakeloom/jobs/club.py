"""Runnable club queries over a folder of input tables, with DuckDB SQL stating what each returns.

Table changes return the new snapshot after publishing it: the snapshot is
checked, written to a new location and the catalog table is repointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import tables as T
from lakeloom.operators.relational import pivot_counts
from lakeloom.plans import club as C
from lakeloom.sources.catalog import count_back, save_table, save_table_partitioned
from lakeloom.tables import load, table_path

MONTH_START, MONTH_END = "2012-09-01 00:00:00", "2012-10-01 00:00:00"
SINCE = "2012-09-01 00:00:00"
LIST_PAGE = (20, 40)
CALENDAR_FIRST, CALENDAR_LAST = "2012-10-01", "2012-10-31"
SPA_SUITE = {"facid": 9, "name": "Spa Suite", "membercost": 20, "guestcost": 30, "initialoutlay": 100000,
             "monthlymaintenance": 800}


def _members(spark, d):
    return load(spark, d, "club_members")


def _facilities(spark, d):
    return load(spark, d, "club_facilities")


def _bookings(spark, d):
    return load(spark, d, "club_bookings")


def facility_slots(spark: SparkSession, d: str) -> DataFrame:
    return C.facility_slots(_bookings(spark, d))


def facility_slots_in_month(spark: SparkSession, d: str) -> DataFrame:
    totals = C.facility_slots_in_period(_bookings(spark, d), MONTH_START, MONTH_END)
    saved = save_table(totals, "club.facility_slots_in_month")
    return saved.orderBy("total_slots", "facid")


def facility_monthly_slots(spark: SparkSession, d: str) -> DataFrame:
    return C.facility_monthly_slots(_bookings(spark, d), 2012)


def members_with_bookings(spark: SparkSession, d: str) -> DataFrame:
    return C.members_with_bookings(_bookings(spark, d))


def first_booking_since(spark: SparkSession, d: str) -> DataFrame:
    return C.first_booking_since(_members(spark, d), _bookings(spark, d), SINCE)


def members_with_total_count(spark: SparkSession, d: str) -> DataFrame:
    return C.members_with_total_count(_members(spark, d))


def numbered_members(spark: SparkSession, d: str) -> DataFrame:
    return C.numbered_members(_members(spark, d))


def member_list_page(spark: SparkSession, d: str) -> DataFrame:
    return C.member_list_page(_members(spark, d), *LIST_PAGE)


def recommendation_reach(spark: SparkSession, d: str) -> DataFrame:
    return C.recommendation_reach(_members(spark, d))


def top_facilities_with_ties(spark: SparkSession, d: str) -> DataFrame:
    return C.top_facilities(_bookings(spark, d))


def formatted_member_names(spark: SparkSession, d: str) -> DataFrame:
    return C.formatted_names(_members(spark, d))


def phones_with_parentheses(spark: SparkSession, d: str) -> DataFrame:
    return C.phones_with_parentheses(_members(spark, d))


def members_by_initial(spark: SparkSession, d: str) -> DataFrame:
    return C.members_by_initial(_members(spark, d))


def bookings_by_month_number(spark: SparkSession, d: str) -> DataFrame:
    return C.bookings_by_month_number(_bookings(spark, d))


def daily_booking_calendar(spark: SparkSession, d: str) -> DataFrame:
    return C.daily_booking_calendar(_bookings(spark, d), CALENDAR_FIRST, CALENDAR_LAST)


def member_facility_pairs(spark: SparkSession, d: str) -> DataFrame:
    pairs = C.member_facility_pairs(_members(spark, d), _facilities(spark, d), _bookings(spark, d), "Court")
    saved = save_table_partitioned(pairs, "club.member_facility_pairs", ["facility"])
    return saved.select("member", "facility").orderBy("member", "facility")


def _publish_checked(df: DataFrame, name: str, table_name: str, key: list[str], not_null: list[str], limits=None):
    T.enforce_constraints(T.check_table_constraints(df, table_name, key, not_null, limits))
    return save_table(df, name).select(*df.columns)


def insert_facility(spark: SparkSession, d: str) -> DataFrame:
    new = T.insert_rows(_facilities(spark, d), [SPA_SUITE])
    return _publish_checked(new, "club.facilities", "club_facilities", ["facid"], C.FACILITY_COLUMNS)


def insert_facility_next_key(spark: SparkSession, d: str) -> DataFrame:
    row = {k: v for k, v in SPA_SUITE.items() if k != "facid"}
    new = T.insert_with_next_key(_facilities(spark, d), [row], "facid")
    return save_table(new, "club.facilities").select(*C.FACILITY_COLUMNS)


def update_facility_outlay(spark: SparkSession, d: str) -> DataFrame:
    new = T.update_where(_facilities(spark, d), F.col("facid") == 1, {"initialoutlay": F.lit(10000)})
    return save_table(new, "club.facilities").select(*C.FACILITY_COLUMNS)


def update_facility_from_row(spark: SparkSession, d: str) -> DataFrame:
    fac = _facilities(spark, d)
    price = {c: (F.col(c) * F.lit(1.1).cast("decimal(2,1)")).cast("decimal(18,4)") for c in ["membercost", "guestcost"]}
    new = T.update_from_row(fac, F.col("facid") == 1, F.col("facid") == 0, price)
    return save_table(new, "club.facilities").select(*C.FACILITY_COLUMNS)


def delete_all_bookings(spark: SparkSession, d: str) -> DataFrame:
    return save_table(T.delete_all(_bookings(spark, d)), "club.bookings").select(*C.BOOKING_COLUMNS)


def delete_members_where(spark: SparkSession, d: str) -> DataFrame:
    cond = F.col("joindate") >= F.lit("2013-06-01 00:00:00").cast("timestamp_ntz")
    return save_table(T.delete_where(_members(spark, d), cond), "club.members").select(*C.MEMBER_COLUMNS)


def delete_members_without_bookings(spark: SparkSession, d: str) -> DataFrame:
    kept = C.delete_members_without_bookings(_members(spark, d), _bookings(spark, d))
    return save_table(kept, "club.members").select(*C.MEMBER_COLUMNS)


def facility_monthly_profit(spark: SparkSession, d: str) -> DataFrame:
    return C.facility_monthly_profit(_bookings(spark, d), _facilities(spark, d))


def member_directory(spark: SparkSession, d: str) -> DataFrame:
    return C.member_directory(_members(spark, d))


def cheap_facilities(spark: SparkSession, d: str) -> DataFrame:
    return C.cheap_facilities(_facilities(spark, d))


def facilities_by_name(spark: SparkSession, d: str) -> DataFrame:
    return C.facilities_by_name(_facilities(spark, d), "Court")


def facilities_by_prefix_any_case(spark: SparkSession, d: str) -> DataFrame:
    return C.facilities_by_prefix_any_case(_facilities(spark, d), "clay")


def facilities_in_list(spark: SparkSession, d: str) -> DataFrame:
    return C.facilities_in_list(_facilities(spark, d), [1, 5])


def members_joined_since(spark: SparkSession, d: str) -> DataFrame:
    return C.members_joined_since(_members(spark, d), SINCE)


def names_union(spark: SparkSession, d: str) -> DataFrame:
    return C.names_union(_members(spark, d), _facilities(spark, d))


def member_booking_times(spark: SparkSession, d: str) -> DataFrame:
    return C.member_booking_times(_members(spark, d), _bookings(spark, d), "GUEST", "GUEST")


def court_bookings_on_day(spark: SparkSession, d: str) -> DataFrame:
    return C.court_bookings_on_day(_facilities(spark, d), _bookings(spark, d), "Court", "2012-09-21")


def members_with_recommender(spark: SparkSession, d: str) -> DataFrame:
    return C.members_with_recommender(_members(spark, d))


def member_recommender_names(spark: SparkSession, d: str) -> DataFrame:
    return C.member_recommender_names(_members(spark, d))


def recommenders(spark: SparkSession, d: str) -> DataFrame:
    return C.recommenders(_members(spark, d))


def recommendation_counts(spark: SparkSession, d: str) -> DataFrame:
    return C.recommendation_counts(_members(spark, d))


def check_club_constraints(spark: SparkSession, d: str) -> DataFrame:
    return C.constraint_report(_members(spark, d), _facilities(spark, d), _bookings(spark, d))


def check_foreign_keys(spark: SparkSession, d: str) -> DataFrame:
    return C.foreign_key_report(
        _members(spark, d), _facilities(spark, d), _bookings(spark, d), load(spark, d, "host_info"),
        load(spark, d, "host_usage"),
    )


def facility_month_grid(spark: SparkSession, d: str) -> DataFrame:
    """Bookings per month, with a column for every facility in the facilities table."""
    facilities = [r.facid for r in _facilities(spark, d).select("facid").distinct().sort("facid").collect()]
    month = (F.year("starttime") * 100 + F.month("starttime")).alias("year_month")
    return pivot_counts(_bookings(spark, d), [month], "facid", facilities, "facility_", "bookings")


def club_load_tables(spark: SparkSession, d: str) -> DataFrame:
    """Read the three tables under declared schemas, save them as catalog tables and count them back."""
    pairs = [
        ("members", "club_members", C.MEMBERS_SCHEMA),
        ("facilities", "club_facilities", C.FACILITIES_SCHEMA),
        ("bookings", "club_bookings", C.BOOKINGS_SCHEMA),
    ]
    for name, source, schema in pairs:
        save_table(spark.read.schema(schema).parquet(table_path(d, source)), name)
    return count_back(spark, [p[0] for p in pairs])


# ------------------------------------------- the same results stated in DuckDB SQL

FACILITY_SLOTS_SQL = "SELECT facid, sum(slots)::BIGINT AS total_slots FROM club_bookings GROUP BY facid"

FACILITY_SLOTS_IN_MONTH_SQL = """
SELECT facid, sum(slots)::BIGINT AS total_slots FROM club_bookings
WHERE starttime >= TIMESTAMP '2012-09-01 00:00:00' AND starttime < TIMESTAMP '2012-10-01 00:00:00'
GROUP BY facid ORDER BY total_slots, facid
"""

FACILITY_MONTHLY_SLOTS_SQL = """
SELECT facid, CAST(month(starttime) AS INTEGER) AS month, sum(slots)::BIGINT AS total_slots
FROM club_bookings WHERE year(starttime) = 2012 GROUP BY ALL
"""

MEMBERS_WITH_BOOKINGS_SQL = "SELECT count(DISTINCT memid) AS members FROM club_bookings"

FIRST_BOOKING_SINCE_SQL = """
SELECT m.memid, m.surname, m.firstname, min(b.starttime) AS first_start
FROM club_members m JOIN club_bookings b ON b.memid = m.memid
WHERE b.starttime >= TIMESTAMP '2012-09-01 00:00:00' GROUP BY m.memid, m.surname, m.firstname
"""

MEMBERS_WITH_TOTAL_COUNT_SQL = """
SELECT memid, firstname, surname, (SELECT count(*) FROM club_members) AS member_count FROM club_members
"""

NUMBERED_MEMBERS_SQL = """
SELECT row_number() OVER (ORDER BY joindate ASC NULLS LAST, memid) AS row_number, memid, firstname, surname
FROM club_members
"""

TOP_FACILITIES_WITH_TIES_SQL = """
WITH t AS (SELECT facid, sum(slots)::BIGINT AS total_slots FROM club_bookings GROUP BY facid)
SELECT facid, total_slots FROM t WHERE total_slots = (SELECT max(total_slots) FROM t)
"""

FORMATTED_MEMBER_NAMES_SQL = "SELECT memid, surname || ', ' || firstname AS name FROM club_members"

PHONES_WITH_PARENTHESES_SQL = """
SELECT memid, telephone FROM club_members WHERE regexp_matches(telephone, '[()]') ORDER BY memid
"""

MEMBERS_BY_INITIAL_SQL = "SELECT substring(surname, 1, 1) AS letter, count(*) AS members FROM club_members GROUP BY 1"

BOOKINGS_BY_MONTH_NUMBER_SQL = """
SELECT CAST(month(starttime) AS INTEGER) AS month, count(*) AS bookings FROM club_bookings GROUP BY 1
"""

DAILY_BOOKING_CALENDAR_SQL = """
SELECT CAST(d.day AS DATE) AS day, count(b.bookid) AS bookings
FROM generate_series(DATE '2012-10-01', DATE '2012-10-31', INTERVAL 1 DAY) AS d(day)
LEFT JOIN club_bookings b ON CAST(b.starttime AS DATE) = CAST(d.day AS DATE)
GROUP BY 1
"""

MEMBER_FACILITY_PAIRS_SQL = """
SELECT DISTINCT m.firstname || ' ' || m.surname AS member, f.name AS facility
FROM club_bookings b JOIN club_facilities f ON b.facid = f.facid JOIN club_members m ON b.memid = m.memid
WHERE contains(f.name, 'Court') ORDER BY member, facility
"""

_FACILITIES = "SELECT facid, name, membercost, guestcost, initialoutlay, monthlymaintenance FROM club_facilities"

INSERT_FACILITY_SQL = f"{_FACILITIES} UNION ALL SELECT 9, 'Spa Suite', 20, 30, 100000, 800"

INSERT_FACILITY_NEXT_KEY_SQL = f"""
{_FACILITIES} UNION ALL
SELECT coalesce((SELECT max(facid) FROM club_facilities), 0) + 1, 'Spa Suite', 20, 30, 100000, 800
"""

UPDATE_FACILITY_OUTLAY_SQL = """
SELECT facid, name, membercost, guestcost,
       CASE WHEN facid = 1 THEN 10000::DECIMAL(18,4) ELSE initialoutlay END AS initialoutlay, monthlymaintenance
FROM club_facilities
"""

UPDATE_FACILITY_FROM_ROW_SQL = """
SELECT facid, name,
  CASE WHEN facid = 1 THEN CAST((SELECT membercost FROM club_facilities WHERE facid = 0) * 1.1 AS DECIMAL(18,4))
       ELSE membercost END AS membercost,
  CASE WHEN facid = 1 THEN CAST((SELECT guestcost FROM club_facilities WHERE facid = 0) * 1.1 AS DECIMAL(18,4))
       ELSE guestcost END AS guestcost,
  initialoutlay, monthlymaintenance
FROM club_facilities
"""

DELETE_ALL_BOOKINGS_SQL = "SELECT bookid, facid, memid, starttime, slots FROM club_bookings WHERE false"

_MEMBERS = "memid, surname, firstname, address, zipcode, telephone, recommendedby, joindate"

DELETE_MEMBERS_WHERE_SQL = f"""
SELECT {_MEMBERS} FROM club_members WHERE NOT coalesce(joindate >= TIMESTAMP '2013-06-01 00:00:00', false)
"""

DELETE_MEMBERS_WITHOUT_BOOKINGS_SQL = """
WITH gone AS (SELECT memid FROM club_members WHERE memid <> 0
              AND memid NOT IN (SELECT memid FROM club_bookings))
SELECT memid, surname, firstname, address, zipcode, telephone,
       CASE WHEN recommendedby IN (SELECT memid FROM gone) THEN NULL ELSE recommendedby END AS recommendedby,
       joindate
FROM club_members WHERE memid NOT IN (SELECT memid FROM gone)
"""

CHEAP_FACILITIES_SQL = """
SELECT facid, name, membercost, monthlymaintenance FROM club_facilities
WHERE membercost > 0 AND membercost < monthlymaintenance / 50
"""

FACILITIES_BY_NAME_SQL = f"{_FACILITIES} WHERE contains(name, 'Court')"

FACILITIES_BY_PREFIX_ANY_CASE_SQL = "SELECT facid, name FROM club_facilities WHERE starts_with(lower(name), 'clay')"

FACILITIES_IN_LIST_SQL = f"{_FACILITIES} WHERE facid IN (1, 5)"

MEMBERS_JOINED_SINCE_SQL = """
SELECT memid, surname, firstname, joindate FROM club_members WHERE joindate >= TIMESTAMP '2012-09-01 00:00:00'
"""

NAMES_UNION_SQL = "SELECT surname FROM club_members UNION SELECT name FROM club_facilities"

MEMBER_BOOKING_TIMES_SQL = """
SELECT b.bookid, b.starttime FROM club_bookings b
WHERE b.memid IN (SELECT memid FROM club_members WHERE firstname = 'GUEST' AND surname = 'GUEST')
"""

COURT_BOOKINGS_ON_DAY_SQL = """
SELECT b.bookid, b.starttime, f.name FROM club_bookings b JOIN club_facilities f ON b.facid = f.facid
WHERE contains(f.name, 'Court') AND b.starttime >= TIMESTAMP '2012-09-21 00:00:00'
  AND b.starttime < TIMESTAMP '2012-09-22 00:00:00'
ORDER BY b.starttime, f.name, b.bookid
"""

MEMBERS_WITH_RECOMMENDER_SQL = """
SELECT m.memid, m.surname, m.firstname, r.surname AS rec_surname, r.firstname AS rec_firstname
FROM club_members m LEFT JOIN club_members r ON m.recommendedby = r.memid
ORDER BY m.surname NULLS LAST, m.firstname NULLS LAST, m.memid
"""

MEMBER_RECOMMENDER_NAMES_SQL = """
SELECT DISTINCT m.firstname || ' ' || m.surname AS member,
       (SELECT r.firstname || ' ' || r.surname FROM club_members r WHERE r.memid = m.recommendedby) AS recommender
FROM club_members m
"""

RECOMMENDERS_SQL = """
SELECT DISTINCT firstname, surname FROM club_members
WHERE memid IN (SELECT recommendedby FROM club_members WHERE recommendedby IS NOT NULL)
ORDER BY surname, firstname
"""

RECOMMENDATION_COUNTS_SQL = """
SELECT recommendedby, count(*) AS recommendations FROM club_members
WHERE recommendedby IS NOT NULL GROUP BY recommendedby
"""

CHECK_CLUB_CONSTRAINTS_SQL = """
SELECT 'club_members' AS table_name, rule, violations FROM (
  SELECT count(*) - count(DISTINCT memid) AS primary_key_duplicate,
         count(*) FILTER (WHERE memid IS NULL OR surname IS NULL OR firstname IS NULL OR address IS NULL
                          OR zipcode IS NULL OR telephone IS NULL OR joindate IS NULL) AS not_null,
         count(*) FILTER (WHERE length(surname) > 200) AS surname_too_long,
         count(*) FILTER (WHERE length(firstname) > 200) AS firstname_too_long,
         count(*) FILTER (WHERE length(address) > 300) AS address_too_long,
         count(*) FILTER (WHERE length(telephone) > 20) AS telephone_too_long
  FROM club_members)
UNPIVOT (violations FOR rule IN (primary_key_duplicate, not_null, surname_too_long, firstname_too_long,
                                 address_too_long, telephone_too_long))
UNION ALL
SELECT 'club_facilities', rule, violations FROM (
  SELECT count(*) - count(DISTINCT facid) AS primary_key_duplicate,
         count(*) FILTER (WHERE facid IS NULL OR name IS NULL OR membercost IS NULL OR guestcost IS NULL
                          OR initialoutlay IS NULL OR monthlymaintenance IS NULL) AS not_null
  FROM club_facilities) UNPIVOT (violations FOR rule IN (primary_key_duplicate, not_null))
UNION ALL
SELECT 'club_bookings', rule, violations FROM (
  SELECT count(*) - count(DISTINCT bookid) AS primary_key_duplicate,
         count(*) FILTER (WHERE bookid IS NULL OR facid IS NULL OR memid IS NULL OR starttime IS NULL
                          OR slots IS NULL) AS not_null
  FROM club_bookings) UNPIVOT (violations FOR rule IN (primary_key_duplicate, not_null))
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'bookings_member' AS constraint_name, memid AS missing_key, count(*) AS rows FROM club_bookings
WHERE memid IS NOT NULL AND memid NOT IN (SELECT memid FROM club_members WHERE memid IS NOT NULL) GROUP BY memid
UNION ALL
SELECT 'bookings_facility', facid, count(*) FROM club_bookings
WHERE facid IS NOT NULL AND facid NOT IN (SELECT facid FROM club_facilities WHERE facid IS NOT NULL) GROUP BY facid
UNION ALL
SELECT 'members_recommender', recommendedby, count(*) FROM club_members
WHERE recommendedby IS NOT NULL AND recommendedby NOT IN (SELECT memid FROM club_members WHERE memid IS NOT NULL)
GROUP BY recommendedby
UNION ALL
SELECT 'usage_host', host_id, count(*) FROM host_usage
WHERE host_id IS NOT NULL AND host_id NOT IN (SELECT id FROM host_info WHERE id IS NOT NULL) GROUP BY host_id
"""

CLUB_LOAD_TABLES_SQL = """
SELECT 'members' AS table_name, count(*) AS row_count FROM club_members
UNION ALL SELECT 'facilities', count(*) FROM club_facilities
UNION ALL SELECT 'bookings', count(*) FROM club_bookings
"""

FACILITY_MONTHLY_PROFIT_SQL = """
WITH b AS (SELECT *, year(starttime) * 100 + month(starttime) AS year_month FROM club_bookings),
grid AS (SELECT * FROM club_facilities, (SELECT DISTINCT year_month FROM b) m),
earned AS (SELECT g.facid, g.name, g.year_month, g.monthlymaintenance,
                  coalesce(sum(b.slots * CASE WHEN b.memid = 0 THEN g.guestcost ELSE g.membercost END), 0) AS revenue
           FROM grid g LEFT JOIN b ON g.facid = b.facid AND g.year_month = b.year_month GROUP BY ALL)
SELECT facid, name, CAST(year_month AS INTEGER) AS year_month, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(revenue - monthlymaintenance AS DECIMAL(38,4)) AS profit
FROM earned
"""

MEMBER_DIRECTORY_SQL = """
SELECT m.memid, concat_ws(', ', m.surname, m.firstname) AS name, concat_ws(' ', r.firstname, r.surname) AS recommended_by
FROM club_members m LEFT JOIN club_members r ON m.recommendedby = r.memid
ORDER BY m.surname NULLS LAST, m.firstname NULLS LAST, m.memid
"""

# Columns for the nine facilities that the table holds today; the query finds them in the data.
FACILITY_MONTH_GRID_SQL = (
    "SELECT year(starttime) * 100 + month(starttime) AS year_month, count(*) AS bookings, "
    + ", ".join(f"count(*) FILTER (WHERE facid = {i}) AS facility_{i}" for i in range(9))
    + " FROM club_bookings GROUP BY 1"
)

MEMBER_LIST_PAGE_SQL = """
SELECT position, memid, surname, firstname
FROM (SELECT *, row_number() OVER (ORDER BY surname NULLS LAST, firstname NULLS LAST, memid) - 1 AS position FROM club_members) m
WHERE position >= 20 AND position < 40
"""

RECOMMENDATION_REACH_SQL = """
WITH RECURSIVE links AS (
  SELECT m.recommendedby AS above, m.memid FROM club_members m
  WHERE m.recommendedby <> m.memid AND m.recommendedby IN (SELECT memid FROM club_members)),
walk AS (SELECT above, memid, 1 AS steps FROM links
         UNION SELECT w.above, l.memid, w.steps + 1 FROM walk w JOIN links l ON l.above = w.memid
         WHERE w.steps < (SELECT count(*) FROM links)),
reached AS (SELECT above, memid, min(steps) AS steps FROM walk WHERE above <> memid GROUP BY ALL)
SELECT m.memid, count(*) FILTER (WHERE r.steps = 1) AS direct, count(r.memid) AS total, coalesce(max(r.steps), 0) AS levels
FROM club_members m LEFT JOIN reached r ON r.above = m.memid GROUP BY m.memid
"""
