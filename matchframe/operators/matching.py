"""Relating volunteers to requests: skill matches, shortfalls, eligibility,
interests in titles and out-of-area applicants.

Shapes chosen for scale:

* Coverage starts from the distinct valid (request, volunteer) pairs and joins
  skills by volunteer, instead of pairing every skill need with every holder
  of the skill.
* Eligibility joins on (city, skill pair), so only volunteer-request pairs
  sharing two skills are ever formed; people and requests without skills meet
  in the same way, on no pair.
* Results that hold many volunteers for each of many requests are formed last,
  from lists of volunteers, and never shuffled.
* Pattern joins compare titles with the distinct interests only, a small
  vocabulary (see :mod:`.patterns`).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, functions as F

from ..functions import at_midnight, camel_case_phrase, recode_interest, title_interest_prefix
from ..tables import Tables
from .ordered import dealt_anew
from .patterns import contains_join, ilike_join

REQUEST_COLUMNS = (
    "request_id",
    "beneficiary_id",
    "number_of_volunteers",
    "priority_value",
    "start_date",
    "end_date",
    "register_by_date",
)

#: Parts into which the volunteers of a common city, skill pair or interest are dealt.
LOTS = 8


def _request_columns(db: Tables) -> DataFrame:
    return db.request.withColumnRenamed("id", "request_id").select(*REQUEST_COLUMNS)


def _request_ids(db: Tables) -> DataFrame:
    return db.request.select(F.col("id").alias("request_id"))


def _volunteer_ids(db: Tables) -> DataFrame:
    return db.volunteer.select(F.col("id").alias("volunteer_id"))


def interest_assignment_corrected(db: Tables, aliases: dict | None = None) -> DataFrame:
    """Distinct interest assignments with the interest alias recoded."""
    return db.interest_assignment.select(
        recode_interest("interest_name", aliases).alias("interest_name"), "volunteer_id"
    )


def interest_corrected(db: Tables, aliases: dict | None = None) -> DataFrame:
    """The interest vocabulary with the alias recoded."""
    return db.interest.select(recode_interest("name", aliases).alias("interest_name"))


def valid_pairs(applications: DataFrame) -> DataFrame:
    """Distinct (request_id, volunteer_id), both known, with a valid application."""
    return (
        applications.filter(F.col("is_valid") & F.col("request_id").isNotNull() & F.col("volunteer_id").isNotNull())
        .select("request_id", "volunteer_id")
        .distinct()
    )


def matched_skill_rows(db: Tables, pairs: DataFrame) -> DataFrame:
    """For each (request_id, volunteer_id) pair, the request_skill rows of the
    request whose skill the volunteer holds.  Joins by volunteer first, then
    keeps the (request, skill) combinations the request asks for."""
    held = pairs.join(db.skill_assignment.select("volunteer_id", "skill_name"), "volunteer_id")
    return held.join(db.request_skill, ["request_id", "skill_name"])


def applicant_skill_matches(db: Tables) -> DataFrame:
    """For each valid application: requested skills the applicant holds.

    In the legacy arithmetic kept here, a pair that applied k times yields k
    rows, each with k times its count."""
    pairs = (
        db.volunteer_application.filter(F.col("is_valid"))
        .groupBy("request_id", "volunteer_id").agg(F.count(F.lit(1)).alias("k"))
        .join(_request_ids(db), "request_id", "left_semi")
    )
    m = matched_skill_rows(db, pairs).groupBy("request_id", "volunteer_id").agg(F.count(F.lit(1)).alias("m"))
    names = db.volunteer.select(F.col("id").alias("volunteer_id"), F.col("name").alias("volunteer_name"))
    return (
        pairs.join(m, ["request_id", "volunteer_id"], "left")
        .join(names, "volunteer_id")
        .withColumn("_n", F.explode(F.sequence(F.lit(1).cast("long"), F.col("k"))))
        .select(
            "request_id",
            "volunteer_id",
            "volunteer_name",
            (F.col("k") * F.coalesce("m", F.lit(0))).cast("bigint").alias("matching_skills"),
        )
        .orderBy("request_id", F.desc("matching_skills"), "volunteer_name", "volunteer_id")
    )


def skill_coverage(db: Tables, pairs: DataFrame) -> DataFrame:
    """(request_id, skill_name, covered): distinct volunteers among ``pairs``
    holding each skill the request needs.  The holders are counted before the
    needs are looked up, so each task sends one partial count per key."""
    needed = db.request_skill.select("request_id", "skill_name").distinct()
    return (
        pairs.join(db.skill_assignment.select("volunteer_id", "skill_name"), "volunteer_id")
        .groupBy("request_id", "skill_name")
        .agg(F.count(F.lit(1)).alias("covered"))
        .join(needed, ["request_id", "skill_name"], "left_semi")
    )


def skill_needs(db: Tables) -> DataFrame:
    """Distinct (request_id, skill_name, min_need) of existing requests, head-count known."""
    return (
        db.request_skill.filter(F.col("min_need").isNotNull())
        .select("request_id", "skill_name", "min_need")
        .distinct()
        .join(_request_ids(db), "request_id", "left_semi")
    )


def shortfall_from_coverage(needs: DataFrame, coverage: DataFrame) -> DataFrame:
    """Skill needs left uncovered, given a coverage table."""
    missing = (F.col("min_need") - F.coalesce("covered", F.lit(0))).cast("bigint")
    return (
        needs.join(coverage, ["request_id", "skill_name"], "left")
        .select("request_id", "skill_name", "min_need", missing.alias("missing_volunteers"))
        .filter(F.col("missing_volunteers") > 0)
    )


def skill_shortfall_rows(db: Tables) -> DataFrame:
    """Unsorted skill shortfalls, for reports that aggregate them further."""
    coverage = skill_coverage(db, valid_pairs(db.raw("volunteer_application")))
    return shortfall_from_coverage(skill_needs(db), coverage)


def skill_shortfall(db: Tables) -> DataFrame:
    """Head-count needed per skill minus distinct valid applicants holding it,
    where positive.  One volunteer counts towards every skill they hold."""
    return skill_shortfall_rows(db).orderBy("request_id", "skill_name", "min_need")


def skill_pairs(owners: DataFrame, holdings: DataFrame, key: str) -> DataFrame:
    """The rows of ``owners`` with every two distinct skill names a < b held by
    ``key``, and the skills ``before`` b other than a.  An owner without any
    skill gets one row, where a and b are null.

    The pairs of one owner are built from that owner's own skill set, so
    their number is bounded by the skill vocabulary, not by the data."""
    sets = holdings.groupBy(key).agg(F.array_sort(F.collect_set("skill_name")).alias("s"))
    n = F.size("s")

    def pair(i, b, j):
        a = F.element_at("s", i)
        return F.struct(a.alias("a"), b.alias("b"), F.array_remove(F.slice("s", F.lit(1), i + j), a).alias("before"))

    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), n), lambda i: F.transform(F.slice("s", i + 1, n), lambda b, j: pair(i, b, j))
    ))
    no_skill = F.expr("array(struct(string(null) AS a, string(null) AS b, array_remove(array(''), '') AS before))")
    return (
        owners.join(sets, key, "left")
        .select(*owners.columns, F.explode(F.when(F.col("s").isNull(), no_skill).otherwise(pairs)).alias("p"))
        .select(*owners.columns, "p.a", "p.b", "p.before")
    )


def eligible_rows(db: Tables, requests: DataFrame, applications: DataFrame | None = None) -> DataFrame:
    """``volunteer_id`` and the columns of ``requests`` (id column ``request_id``)
    for requests located in the volunteer's home city that share at least two
    skills with the volunteer, or where neither has a skill.  Pairs found in
    ``applications`` are left out.

    By the legacy rule kept here, the home city only has to be in *somebody's*
    range.  Volunteers and requests meet on (city, skill pair), and only on the
    first pair they share: where nothing else before its second skill is
    shared.  So each result is formed once, and volunteers stay together in
    lists until then.  The result grows with volunteers times requests; what
    is shuffled grows with the tables.
    """
    range_cities = db.volunteer_range.filter(F.col("city_id").isNotNull()).select("city_id").distinct()
    vols = (
        db.volunteer.filter(F.col("city_id").isNotNull())
        .select(F.col("id").alias("volunteer_id"), "city_id")
        .join(range_cities, "city_id", "left_semi")
    )
    located = db.request_location.filter(F.col("city_id").isNotNull()).select("request_id", "city_id")
    offers = skill_pairs(vols, db.skill_assignment.select("volunteer_id", "skill_name"), "volunteer_id").withColumn(
        "lot", _dealt("volunteer_id", LOTS))
    wants = skill_pairs(
        located.join(requests, "request_id"), db.request_skill.select("request_id", "skill_name"), "request_id"
    ).withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(LOTS - 1))))

    meeting = ["city_id", "lot", "a", "b"]
    crowds = offers.groupBy(*meeting, "before").agg(F.collect_list("volunteer_id").alias("volunteers"))
    volunteers = F.col("o.volunteers")
    if applications is not None:
        # Most applicants live elsewhere, so only those at home in a city of the request get skill pairs.
        places = dealt_anew(located.join(requests.select("request_id"), "request_id", "left_semi"), "request_id")
        applied = (
            applications.select("request_id", "volunteer_id")
            .join(places, "request_id")
            .join(offers.drop("before"), ["volunteer_id", "city_id"])
            .groupBy("request_id", *meeting).agg(F.collect_set("volunteer_id").alias("applied"))
        ).alias("x")
        wants = wants.alias("w").join(
            applied, _same(["request_id", *meeting], "w", "x"), "left").select("w.*", "x.applied")
        volunteers = F.when(F.col("r.applied").isNull(), volunteers).otherwise(F.array_except(volunteers, "r.applied"))
    first_shared = ~F.arrays_overlap("o.before", "r.before")
    return (
        crowds.alias("o").hint("merge")
        .join(wants.alias("r"), _same(meeting, "o", "r") & first_shared)
        .select(F.explode(volunteers).alias("volunteer_id"), *[f"r.{c}" for c in requests.columns])
    )


def _same(columns: list[str], left: str, right: str) -> Column:
    """Whether two aliased tables agree in these columns, nulls being equal."""
    return reduce(and_, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def _dealt(column: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")


def eligible_requests(db: Tables) -> DataFrame:
    """Eligible (volunteer, request) pairs with the request's columns.
    No application is needed."""
    return eligible_rows(db, _request_columns(db))


def eligible_not_applied(db: Tables, as_of=None) -> DataFrame:
    """Open requests (deadline on or after ``as_of``) for which a volunteer is
    eligible but has not applied, valid or not: recommendations."""
    open_reqs = db.request.filter(F.col("register_by_date") >= at_midnight(as_of)).select(
        F.col("id").alias("request_id"), "priority_value", "register_by_date"
    )
    return eligible_rows(db, open_reqs, db.raw("volunteer_application"))


def interest_matches(db: Tables, as_of=None) -> DataFrame:
    """Open requests whose title contains one of the volunteer's interests
    written as lower-case words.

    By the legacy rule kept here the title is not lower-cased and the alias is
    not recoded.  Titles are tested against the distinct interest phrases
    only.  The volunteers with an interest stay together in lists until they
    meet the requests, as every one of them gets every request found.
    """
    assignments = db.interest_assignment.join(_volunteer_ids(db), "volunteer_id", "left_semi")
    phrases = assignments.select("interest_name").distinct().withColumn(
        "phrase", camel_case_phrase("interest_name")
    )
    open_reqs = db.request.filter(
        (F.col("register_by_date") >= at_midnight(as_of)) & F.col("title").isNotNull()
    ).withColumnRenamed("id", "request_id")
    hits = contains_join(open_reqs.select("title", *REQUEST_COLUMNS), "title", phrases, "phrase").select(
        "interest_name", *REQUEST_COLUMNS, F.explode(F.sequence(F.lit(0), F.lit(LOTS - 1))).alias("lot"))
    crowds = (
        assignments.groupBy("interest_name", _dealt("volunteer_id", LOTS * 32).alias("list"))
        .agg(F.collect_list("volunteer_id").alias("volunteers"))
        .withColumn("lot", F.col("list") % LOTS)
    )
    return crowds.hint("merge").join(hits, ["interest_name", "lot"]).select(
        F.explode("volunteers").alias("volunteer_id"), *REQUEST_COLUMNS)


def out_of_area_applicants(db: Tables) -> DataFrame:
    """Applications whose volunteer's home city is not a location of the
    request, most travel-ready first.  Validity and range play no part; a
    missing home city or a request without locations always qualifies."""
    apps = db.volunteer_application.select("request_id", "volunteer_id").join(
        _request_ids(db), "request_id", "left_semi"
    )
    vol = db.volunteer.select(
        F.col("id").alias("volunteer_id"), "city_id", "name", "email", "travel_readiness"
    )
    locations = db.request_location.select("request_id", "city_id")
    return (
        apps.join(vol, "volunteer_id")
        .join(locations, ["request_id", "city_id"], "left_anti")
        .orderBy(F.desc_nulls_first("travel_readiness"), "request_id", "volunteer_id")
        .select("request_id", "name", "email")
    )


def request_interests(db: Tables) -> DataFrame:
    """Classify requests by interest: the title without spaces, cut before
    'needed', is a pattern matched case-insensitively against the corrected
    vocabulary.  Titles without 'needed' (or with an empty prefix) get no row."""
    reqs = db.request.select("id", title_interest_prefix("title").alias("prefix")).filter(
        F.col("prefix").isNotNull() & (F.col("prefix") != "")
    )
    vocab = interest_corrected(db)
    return ilike_join(reqs, "prefix", vocab, "interest_name").select("id", "interest_name")


# The same results stated in SQL (DuckDB) over the raw tables, with as_of = 2025-06-01.

INTEREST_ASSIGNMENT_CORRECTED_SQL = """
SELECT CASE WHEN interest_name = 'WorkInATeam' THEN 'WorkInTeam' ELSE interest_name END AS interest_name,
       volunteer_id
FROM (SELECT DISTINCT * FROM interest_assignment)
"""

INTEREST_CORRECTED_SQL = """
SELECT CASE WHEN name = 'WorkInATeam' THEN 'WorkInTeam' ELSE name END AS interest_name FROM interest
"""
