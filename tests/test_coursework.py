"""Scores and assembled submissions of the coursework tables against plain Python."""

from quarry.plans import coursework
from quarry.sources.tables import Tables


def test_scores_equal_plain_comparison(spark, sf001):
    t = Tables(spark, sf001)
    keys = {r.assignment_id: [str(q.trueorfalse).lower() for q in r.questions] for r in t.assignments.collect()}
    got = {r.submission_id: r.score for r in coursework.score_submissions(spark, sf001).collect()}
    rows = t.submissions.collect()
    assert len(got) == len(rows)
    assert all(got[r.submission_id] == sum(a == k for a, k in zip(r.answers.split(" "), keys[r.assignment_id])) for r in rows)


def test_single_answers_become_one_submission(spark, sf001):
    t = Tables(spark, sf001)
    last = {}
    for a in sorted(t.assignments.collect(), key=lambda a: a.assignment_no):
        last[a.course_id] = a.assignment_id
    expect = {}
    for e in t.enrollment.collect():
        given = {a.question_no: a.answer for a in sorted(e.open_answers, key=lambda a: (a.answered_at, a.answer))}
        if given and e.course_id in last:
            expect[last[e.course_id], e.student_id] = " ".join(given.get(q, "") for q in range(1, max(given) + 1))
    got = coursework.assemble_submissions(spark, sf001).collect()
    assert {(r.assignment_id, r.student_id): r.answers for r in got} == expect and len(got) == len(expect) > 0
