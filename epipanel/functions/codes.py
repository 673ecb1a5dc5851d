"""Register codes: maternal priority groups, dose classes, case status, rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Priority-group codes of pregnant and postpartum women in the dose register,
# compared as stored text (so ' 1901' or '1901.00' do not match).
MATERNAL_GROUP_CODES = ("1801", "1801.0", "1901", "1901.0")

# The dose class counted as a first dose; every other class is a later dose.
FIRST_DOSE_CLASS = "1a dose"

# Confirmed COVID-19 final classification code in the case register.
CONFIRMED_CLASS = 5


def is_maternal_group(group_code: Column | str = "group_code") -> Column:
    c = F.col(group_code) if isinstance(group_code, str) else group_code
    return c.isin(*MATERNAL_GROUP_CODES)


def case_status(gestation: str = "gestation", postpartum: str = "postpartum") -> Column:
    """Pregnancy status of a case; null when no rule matches (the row is dropped).

    Trimesters 1-3 and unknown gestational age come first; a not-pregnant or
    unknown-pregnancy case that is postpartum is 'puerp'.
    """
    g, p = F.col(gestation), F.col(postpartum)
    return (
        F.when(g == 1, "1tri")
        .when(g == 2, "2tri")
        .when(g == 3, "3tri")
        .when(g == 4, "IG_ig")
        .when(g.isin(5, 9) & (p == 1), "puerp")
    )


def is_death(outcome: str = "outcome") -> Column:
    return F.col(outcome).isin(2, 3)


def is_unknown(code: str) -> Column:
    """Code 9 or null: the status is not known."""
    return (F.col(code) == 9) | F.col(code).isNull()


def known_rate(hits: Column | str, total: Column | str, unknown: Column | str) -> Column:
    """Percentage of ``hits`` among rows of known status; null when none is known."""
    h = F.col(hits) if isinstance(hits, str) else hits
    n = F.col(total) if isinstance(total, str) else total
    u = F.col(unknown) if isinstance(unknown, str) else unknown
    return F.try_divide(h * 100, n - u)


def with_dose_class(doses: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach ``dose_class`` by exact label match; unmatched and null labels are dropped.

    The dictionary is a lookup of fixed size, joined by broadcast after a size
    check; the comparison is byte-exact (case, blanks and accent composition
    matter).
    """
    from epipanel.sources.tables import small_side

    lookup = small_side(dictionary.select("dose_label", "dose_class"))
    return doses.join(lookup, "dose_label", "inner")
