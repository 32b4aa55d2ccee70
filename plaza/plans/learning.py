"""Reports and checks of the online school: students, courses, enrolments and scores.

Enrolments may repeat a student and course, or have lost the course; results
may be exported twice. Every report first brings both down to one row per
student and course, which also spreads a popular course over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.operators import quality as q
from plaza.plans.quality import validate
from plaza.sources.catalog import Source, Tables, open_tables

PAIR = ("student_id", "course_id")


def course_pairs(t: Tables) -> DataFrame:
    """One row per student and known course id: ``enrolled``, ``enroll_date`` (the earliest) and ``result``, the scores."""
    scores = F.struct("mid_term_score", "final_score")
    no_scores = F.lit(None).cast("struct<mid_term_score: decimal(4,2), final_score: decimal(4,2)>")
    enrolments = t.enrollment.select(*PAIR, F.lit(True).alias("enrolled"), "enroll_date", no_scores.alias("result"))
    results = t.result.select(*PAIR, F.lit(False).alias("enrolled"), F.lit(None).cast("date").alias("enroll_date"), scores.alias("result"))
    both = enrolments.unionByName(results).where(F.col("course_id").isNotNull())
    return both.groupBy(*PAIR).agg(F.max("enrolled").alias("enrolled"), F.min("enroll_date").alias("enroll_date"), F.max("result").alias("result"))


def mean_score(score: str) -> Column:
    """The mean of scores with two decimal places, rounded once, halves away from zero; null without scores."""
    total = F.sum((F.col(score) * 100).cast("bigint"))
    count = F.count(score)
    whole = F.floor((F.abs(total) * 2 + count) / (count * 2))
    return F.when(count > 0, F.signum(total).cast("int") * whole.cast("decimal(20,0)") / 100).cast("decimal(5,2)")


def learning_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Each course with its enrolled and graded students, those still without a final score, and mean scores."""
    t = open_tables(spark, source)
    graded = F.col("result.final_score").isNotNull()
    known = F.col("student_id").isNotNull()
    courses = course_pairs(t).groupBy("course_id").agg(
        F.count_if(F.col("enrolled") & known).alias("enrolled"),
        F.count_if(graded & known).alias("graded"),
        F.count_if(F.col("enrolled") & ~graded & known).alias("ungraded"),
        mean_score("result.mid_term_score").alias("avg_mid_term"),
        mean_score("result.final_score").alias("avg_final"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("enrolled", "graded", "ungraded")]
    return t.course.join(courses, "course_id", "left").select("course_id", "course_name", *counts, "avg_mid_term", "avg_final")


LEARNING_REPORTS_SQL = """
WITH r AS (SELECT DISTINCT student_id, course_id, mid_term_score, final_score FROM result),
e AS (SELECT DISTINCT student_id, course_id FROM enrollment),
s AS (
  SELECT course_id, count(DISTINCT student_id) FILTER (final_score IS NOT NULL) AS graded,
         round(sum(mid_term_score)::DECIMAL(18,2)::DECIMAL(30,12) / count(mid_term_score), 2) AS mid,
         round(sum(final_score)::DECIMAL(18,2)::DECIMAL(30,12) / count(final_score), 2) AS final
  FROM r GROUP BY course_id
), n AS (
  SELECT e.course_id, count(DISTINCT e.student_id) AS enrolled,
         count(DISTINCT e.student_id) FILTER (r.final_score IS NULL) AS ungraded
  FROM e LEFT JOIN r ON r.student_id = e.student_id AND r.course_id = e.course_id GROUP BY e.course_id
)
SELECT c.course_id, c.course_name, coalesce(n.enrolled, 0), coalesce(s.graded, 0), coalesce(n.ungraded, 0),
       CAST(s.mid AS DECIMAL(5,2)), CAST(s.final AS DECIMAL(5,2))
FROM course c LEFT JOIN n ON n.course_id = c.course_id LEFT JOIN s ON s.course_id = c.course_id
"""


def student_transcripts(spark: SparkSession, source: Source) -> DataFrame:
    """Every course that a student enrolled in or has a result for, with names, date and scores."""
    t = open_tables(spark, source)
    students = t.student.groupBy("student_id").agg(F.min("full_name").alias("full_name"))
    courses = t.course.groupBy("course_id").agg(F.min("course_name").alias("course_name"))
    named = course_pairs(t).join(students, "student_id", "left").join(courses, "course_id", "left")
    return named.select(*PAIR, "full_name", "course_name", "enrolled", "enroll_date", "result.mid_term_score", "result.final_score")


STUDENT_TRANSCRIPTS_SQL = """
WITH e AS (SELECT student_id, course_id, min(enroll_date) AS enroll_date FROM enrollment WHERE course_id IS NOT NULL GROUP BY ALL),
r AS (SELECT DISTINCT student_id, course_id, mid_term_score, final_score FROM result WHERE course_id IS NOT NULL),
p AS (SELECT student_id, course_id FROM e UNION SELECT student_id, course_id FROM r)
SELECT p.student_id, p.course_id, s.full_name, c.course_name, e.course_id IS NOT NULL, e.enroll_date, r.mid_term_score, r.final_score
FROM p LEFT JOIN e ON e.student_id = p.student_id AND e.course_id = p.course_id
       LEFT JOIN r ON r.student_id = p.student_id AND r.course_id = p.course_id
       LEFT JOIN student s ON s.student_id = p.student_id LEFT JOIN course c ON c.course_id = p.course_id
"""


def unenrolled_results(spark: SparkSession, source: Source) -> DataFrame:
    """Results in courses that the student certainly never enrolled in.

    An enrolment whose course was lost could be in any course, so it rules out
    all results of its student (SQL's NOT IN).
    """
    t = open_tables(spark, source)
    results = t.result.select(*PAIR, "mid_term_score", "final_score").distinct().alias("r")
    enrolments = t.enrollment.select(*PAIR).alias("e")
    maybe_same = F.coalesce(F.col("r.course_id") == F.col("e.course_id"), F.lit(True))
    return results.join(enrolments, (F.col("r.student_id") == F.col("e.student_id")) & maybe_same, "left_anti")


UNENROLLED_RESULTS_SQL = """
SELECT DISTINCT r.student_id, r.course_id, r.mid_term_score, r.final_score FROM result r
WHERE r.course_id NOT IN (SELECT e.course_id FROM enrollment e WHERE e.student_id = r.student_id)
"""


def learning_rules(t: Tables) -> dict[str, list[q.Rule]]:
    """The operational store's rules for the school's tables."""
    references = [q.foreign_key("student_id", t.student, "student_id"), q.foreign_key("course_id", t.course, "course_id")]
    return {
        "student": [
            q.primary_key(["student_id"]),
            q.unique_folded("email"),
            q.not_null("full_name"),
            q.not_null("email"),
            q.length_at_most("full_name", 100),
            q.length_at_most("email", 100),
        ],
        "course": [
            q.primary_key(["course_id"]),
            q.not_null("course_name"),
            q.length_at_most("course_name", 150),
            q.check("check:sessions", F.col("sessions") > 0),
        ],
        "enrollment": [q.primary_key(PAIR), *references],
        "result": [
            q.primary_key(PAIR),
            q.check("check:mid_term_score", F.col("mid_term_score").between(0, 10)),
            q.check("check:final_score", F.col("final_score").between(0, 10)),
            *references,
        ],
    }


def validate_learning_tables(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Violations per (table, rule) for the school's four tables, zeros included.

    Writes the rows that pass every rule, and those that fail with their
    reasons, to ``output`` or else to the session's shared scratch folder.
    """
    t = open_tables(spark, source)
    return validate(t, learning_rules(t), output)


VALIDATE_LEARNING_TABLES_SQL = """
WITH s AS (SELECT *, count(*) OVER (PARTITION BY student_id) AS n,
                  count(*) OVER (PARTITION BY lower(strip_accents(email))) AS same FROM student),
c AS (SELECT *, count(*) OVER (PARTITION BY course_id) AS n FROM course),
e AS (SELECT *, count(*) OVER (PARTITION BY student_id, course_id) AS n FROM enrollment),
r AS (SELECT *, count(*) OVER (PARTITION BY student_id, course_id) AS n FROM result)
SELECT 'student', 'primary_key', count(*) FROM s WHERE student_id IS NULL OR n > 1
UNION ALL SELECT 'student', 'unique:email', count(*) FROM s WHERE email IS NOT NULL AND same > 1
UNION ALL SELECT 'student', 'not_null:full_name', count(*) FROM s WHERE full_name IS NULL
UNION ALL SELECT 'student', 'not_null:email', count(*) FROM s WHERE email IS NULL
UNION ALL SELECT 'student', 'length:full_name', count(*) FROM s WHERE length(full_name) > 100
UNION ALL SELECT 'student', 'length:email', count(*) FROM s WHERE length(email) > 100
UNION ALL SELECT 'course', 'primary_key', count(*) FROM c WHERE course_id IS NULL OR n > 1
UNION ALL SELECT 'course', 'not_null:course_name', count(*) FROM c WHERE course_name IS NULL
UNION ALL SELECT 'course', 'length:course_name', count(*) FROM c WHERE length(course_name) > 150
UNION ALL SELECT 'course', 'check:sessions', count(*) FROM c WHERE sessions <= 0
UNION ALL SELECT 'enrollment', 'primary_key', count(*) FROM e WHERE student_id IS NULL OR course_id IS NULL OR n > 1
UNION ALL SELECT 'enrollment', 'foreign_key:student_id', count(*) FROM e WHERE NOT EXISTS (FROM student x WHERE x.student_id = e.student_id) AND student_id IS NOT NULL
UNION ALL SELECT 'enrollment', 'foreign_key:course_id', count(*) FROM e WHERE NOT EXISTS (FROM course x WHERE x.course_id = e.course_id) AND course_id IS NOT NULL
UNION ALL SELECT 'result', 'primary_key', count(*) FROM r WHERE student_id IS NULL OR course_id IS NULL OR n > 1
UNION ALL SELECT 'result', 'check:mid_term_score', count(*) FROM r WHERE mid_term_score < 0 OR mid_term_score > 10
UNION ALL SELECT 'result', 'check:final_score', count(*) FROM r WHERE final_score < 0 OR final_score > 10
UNION ALL SELECT 'result', 'foreign_key:student_id', count(*) FROM r WHERE NOT EXISTS (FROM student x WHERE x.student_id = r.student_id) AND student_id IS NOT NULL
UNION ALL SELECT 'result', 'foreign_key:course_id', count(*) FROM r WHERE NOT EXISTS (FROM course x WHERE x.course_id = r.course_id) AND course_id IS NOT NULL
"""
