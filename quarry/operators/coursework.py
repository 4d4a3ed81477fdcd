"""Coursework reports: grading queues, deadlines, rosters, submission assembly and scoring.

Tables (every entity has an ``id``)::

    courses(id, title, instructor_id)        assignments(id, course_id, assignment_no, due_date)
    enrollment(student_id, course_id)        questions(assignment_id, question_no, trueorfalse)
    submissions(id, assignment_id, student_id, answers, score)   score -1 = not graded yet
    answers(assignment_id, student_id, question_no, answer)

Reports cover every entity in one job and take ``as_of`` instead of reading
the clock, so a rerun gives the same answer. A due date equal to ``as_of``
counts as still active.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNGRADED = -1


def deadline_status(assignments: DataFrame, as_of: Column) -> DataFrame:
    """Each assignment marked ``active`` (due at or after ``as_of``) or ``past_due``."""
    return assignments.select(
        F.col("id").alias("assignment_id"),
        "course_id",
        "assignment_no",
        "due_date",
        F.when(F.col("due_date") >= as_of, "active").otherwise("past_due").alias("status"),
    )


def pending_grading(courses: DataFrame, assignments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Ungraded submissions per instructor and course; courses with none show 0."""
    pending = (
        submissions.where(F.col("score") == UNGRADED)
        .groupBy("assignment_id")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    per_course = (
        assignments.select(F.col("id").alias("assignment_id"), "course_id")
        .join(pending, "assignment_id")
        .groupBy("course_id")
        .agg(F.sum("__n").alias("__p"))
    )
    return courses.select("instructor_id", F.col("id").alias("course_id"), "title").join(
        per_course, "course_id", "left"
    ).select("instructor_id", "course_id", "title", F.coalesce("__p", F.lit(0)).cast("long").alias("pending"))


def latest_submissions(submissions: DataFrame) -> DataFrame:
    """One submission per (assignment, student): the one with the highest id."""
    return submissions.groupBy("assignment_id", "student_id").agg(
        F.max_by(F.struct("id", "score"), "id").alias("__s")
    ).select("assignment_id", "student_id", F.col("__s.id").alias("submission_id"), F.col("__s.score").alias("score"))


def submission_roster(
    enrollment: DataFrame, assignments: DataFrame, submissions: DataFrame, as_of: Column
) -> DataFrame:
    """Every enrolled student with every assignment of the course and its state.

    ``state`` is ``missing``, ``ungraded`` or ``scored``; ``deadline`` is
    ``active`` or ``past_due``.
    """
    a = deadline_status(assignments, as_of).select("assignment_id", "course_id", "assignment_no", F.col("status").alias("deadline"))
    pairs = enrollment.select("student_id", "course_id").distinct().join(a, "course_id")
    s = latest_submissions(submissions)
    j = pairs.join(s, ["assignment_id", "student_id"], "left")
    state = (
        F.when(F.col("submission_id").isNull(), "missing")
        .when(F.col("score") == UNGRADED, "ungraded")
        .otherwise("scored")
    )
    return j.select(
        "student_id", "course_id", "assignment_id", "assignment_no", "deadline", state.alias("state"),
        F.when(F.col("score") != UNGRADED, F.col("score")).alias("score"),
    )


def assemble_submissions(answers: DataFrame) -> DataFrame:
    """Per (assignment, student), answers joined by single spaces in question order, ungraded.

    A missing question leaves its place empty, so positions stay aligned
    with question numbers.
    """
    g = answers.groupBy("assignment_id", "student_id").agg(
        F.array_sort(F.collect_list(F.struct("question_no", "answer"))).alias("__a"),
        F.max("question_no").alias("__m"),
    )
    filled = F.transform(
        F.sequence(F.lit(1), F.col("__m")),
        lambda q: F.coalesce(
            F.get(F.transform(F.filter("__a", lambda x: x["question_no"] == q), lambda x: x["answer"]), 0), F.lit("")
        ),
    )
    return g.select(
        "assignment_id", "student_id", F.array_join(filled, " ").alias("answers"),
        F.lit(UNGRADED).alias("score"),
    )


def score_submissions(submissions: DataFrame, questions: DataFrame) -> DataFrame:
    """Score = answers equal, by position, to the lower-cased answer key of that question.

    ``n_questions`` counts the questions with a key among the positions that
    were handed in. The key of an assignment travels as one array, so answers
    are compared in place.
    """
    key = F.struct("question_no", F.lower(F.col("trueorfalse").cast("string")).alias("key"))
    keys = questions.where("trueorfalse is not null").groupBy("assignment_id").agg(F.collect_list(key).alias("__keys"))
    sheets = submissions.select(
        F.col("id").alias("submission_id"), "assignment_id", "student_id", F.split("answers", " ", -1).alias("__answers")
    ).join(keys, "assignment_id", "left")
    asked = F.filter("__keys", lambda k: k["question_no"].between(1, F.size("__answers")))
    right = F.filter("__keys", lambda k: F.get("__answers", k["question_no"] - 1) == k["key"])
    n = lambda found: F.when(F.col("__keys").isNull() | F.col("__answers").isNull(), 0).otherwise(F.size(found))
    return sheets.select(
        "submission_id", "assignment_id", "student_id", n(right).cast("int").alias("score"), n(asked).cast("long").alias("n_questions")
    )


def gradebook(enrollment: DataFrame, assignments: DataFrame, submissions: DataFrame, as_of: Column) -> DataFrame:
    """Per enrolled student and course, the points earned on assignments due before ``as_of``.

    Assignments carry their ``questions`` as a list. The latest submission of
    each assignment counts, handed in late or not: its score or, while ungraded,
    a point for each answer equal to the key at its place.
    """
    key = F.transform("questions", lambda q: q["trueorfalse"].cast("string"))
    due = assignments.where(F.col("due_at") < as_of).select("assignment_id", "course_id", key.alias("key"))
    latest = submissions.groupBy("student_id", "assignment_id").agg(
        F.max_by(F.struct("score", "answers"), F.struct("submitted_at", "submission_id")).alias("last")
    )
    right = F.filter(F.zip_with(F.split("last.answers", " ", -1), "key", lambda answer, k: answer == k), lambda same: same)
    points = F.when(F.col("last.score") == UNGRADED, F.size(right)).otherwise(F.col("last.score"))
    earned = latest.join(due, "assignment_id").groupBy("student_id", "course_id").agg(
        F.count("*").alias("n_submitted"), F.sum(points).alias("points")
    )
    courses = due.groupBy("course_id").agg(F.count("*").alias("n_due"), F.sum(F.size("key")).alias("max_points"))
    rows = enrollment.select("student_id", "course_id").distinct().join(courses, "course_id", "left").join(earned, ["student_id", "course_id"], "left")
    return rows.select("student_id", "course_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_due", "n_submitted", "points", "max_points")])
