"""The grade scale and conversions between letters and points."""

# Points per letter grade, in descending order.
GRADE_POINTS = {
    "A+": 100,
    "A": 95,
    "A-": 90,
    "B+": 87.5,
    "B": 85,
    "B-": 80,
    "C+": 77.5,
    "C": 75,
    "C-": 70,
    "D+": 68.5,
    "D": 65,
    "D-": 62,
    "F": 50,
}
FAILING_GRADE = "F"
NOT_GRADED = "NG"
MIN_PASSING_POINTS = GRADE_POINTS["D-"]

# Weights of a metric's level and change in its blended grade.
LEVEL_SHARE, CHANGE_SHARE = 0.8, 0.2


def blend(level_points: str, change_points: str) -> str:
    """Compute the weighted average of a metric's level and change points, treating null as 0."""
    return (
        f"({LEVEL_SHARE}D * coalesce({level_points}, 0D)"
        f" + {CHANGE_SHARE}D * coalesce({change_points}, 0D))"
    )


def to_letter_grade(points: str) -> str:
    """Return the highest letter grade whose cutoff is met. Below D-, 1 point or more is an F."""
    cutoffs = GRADE_POINTS | {FAILING_GRADE: 1}
    cases = " ".join(
        f"WHEN {points} >= {cutoff}D THEN '{grade}'"
        for grade, cutoff in cutoffs.items()
    )
    return f"CASE {cases} ELSE '{NOT_GRADED}' END"
