"""Coursework jobs over ``assignments``, ``enrollment`` and ``submissions``, with reference SQL where it can state the answer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import coursework
from quarry.sources.tables import Tables

AS_OF = dt.datetime(2016, 12, 1, tzinfo=dt.timezone.utc)


def _as_of():
    return F.timestamp_seconds(F.lit(int(AS_OF.timestamp())))


def _assignments(spark: SparkSession, root: str) -> DataFrame:
    a = Tables(spark, root).assignments
    return a.select(F.col("assignment_id").alias("id"), "course_id", "assignment_no", F.col("due_at").alias("due_date"))


def _submissions(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).submissions.withColumnRenamed("submission_id", "id")


def pending_grading(spark: SparkSession, root: str) -> DataFrame:
    """Ungraded submissions per instructor and course."""
    courses = Tables(spark, root).assignments.select(F.col("course_id").alias("id"), "title", F.col("instructor").alias("instructor_id")).distinct()
    found = coursework.pending_grading(courses, _assignments(spark, root), _submissions(spark, root))
    return found.withColumnRenamed("instructor_id", "instructor")


PENDING_GRADING_SQL = """
SELECT instructor, course_id, title, count(submission_id) AS pending
FROM (SELECT DISTINCT instructor, course_id, title FROM assignments) c
LEFT JOIN (SELECT course_id AS of_course, submission_id FROM submissions JOIN assignments USING (assignment_id) WHERE score = -1) ON of_course = course_id
GROUP BY ALL
"""


def deadline_status(spark: SparkSession, root: str) -> DataFrame:
    """Each assignment marked active or past due as of 2016-12-01."""
    return coursework.deadline_status(_assignments(spark, root), _as_of())


DEADLINE_STATUS_SQL = """
SELECT assignment_id, course_id, assignment_no, due_at AS due_date,
       CASE WHEN due_at >= TIMESTAMPTZ '2016-12-01 00:00:00+00' THEN 'active' ELSE 'past_due' END AS status FROM assignments
"""


def submission_roster(spark: SparkSession, root: str) -> DataFrame:
    """Every enrolled student and assignment: missing, ungraded or scored; active or past due."""
    return coursework.submission_roster(Tables(spark, root).enrollment, _assignments(spark, root), _submissions(spark, root), _as_of())


SUBMISSION_ROSTER_SQL = """
WITH last AS (SELECT assignment_id, student_id, arg_max(score, submission_id) AS s FROM submissions GROUP BY ALL)
SELECT e.student_id, a.course_id, a.assignment_id, a.assignment_no,
       CASE WHEN due_at >= TIMESTAMPTZ '2016-12-01 00:00:00+00' THEN 'active' ELSE 'past_due' END AS deadline,
       CASE WHEN s IS NULL THEN 'missing' WHEN s = -1 THEN 'ungraded' ELSE 'scored' END AS state, nullif(s, -1) AS score
FROM (SELECT DISTINCT student_id, course_id FROM enrollment) e JOIN assignments a USING (course_id)
LEFT JOIN last ON last.assignment_id = a.assignment_id AND last.student_id = e.student_id
"""


def assemble_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Single answers to each course's last assignment joined into one submission, ungraded; of repeated answers the last counts."""
    t = Tables(spark, root)
    last = t.assignments.groupBy("course_id").agg(F.max_by("assignment_id", "assignment_no").alias("assignment_id"))
    given = t.enrollment.select("student_id", "course_id", F.inline("open_answers"))
    order = F.struct("answered_at", "answer")
    answers = given.groupBy("student_id", "course_id", "question_no").agg(F.max_by("answer", order).alias("answer"))
    return coursework.assemble_submissions(answers.join(last, "course_id"))


def score_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Submissions scored by answers equal, by position, to the lower-cased answer key."""
    asked = Tables(spark, root).assignments.select("assignment_id", F.posexplode("questions").alias("place", "q"))
    questions = asked.select("assignment_id", (F.col("place") + 1).alias("question_no"), "q.trueorfalse")
    return coursework.score_submissions(_submissions(spark, root), questions)


def course_gradebook(spark: SparkSession, root: str) -> DataFrame:
    """Each student's points in each course over the assignments past due on 2016-12-01."""
    t = Tables(spark, root)
    return coursework.gradebook(t.enrollment, t.assignments, t.submissions, _as_of())


COURSE_GRADEBOOK_SQL = """
WITH due AS (SELECT *, len(questions) AS n FROM assignments WHERE due_at < TIMESTAMPTZ '2016-12-01 00:00:00+00'),
last AS (SELECT student_id, assignment_id, arg_max({'score': score, 'answers': answers}, {'a': submitted_at, 'b': submission_id}) AS s
         FROM submissions GROUP BY ALL),
earned AS (
  SELECT student_id, course_id, CASE WHEN s.score <> -1 THEN s.score ELSE
    len(list_filter(range(1, n + 1), lambda i: string_split(s.answers, ' ')[i] = CAST(questions[i].trueorfalse AS VARCHAR))) END AS points
  FROM last JOIN due USING (assignment_id)),
sums AS (SELECT student_id, course_id, count(*) AS n, sum(points) AS points FROM earned GROUP BY ALL),
courses AS (SELECT course_id, count(*) AS n_due, sum(n) AS most FROM due GROUP BY ALL)
SELECT student_id, course_id, coalesce(n_due, 0) AS n_due, coalesce(sums.n, 0) AS n_submitted,
       coalesce(points, 0) AS points, coalesce(most, 0) AS max_points
FROM (SELECT DISTINCT student_id, course_id FROM enrollment) LEFT JOIN courses USING (course_id) LEFT JOIN sums USING (student_id, course_id)
"""
