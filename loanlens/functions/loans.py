"""Column builders for the loan tables: parsed codes, bands and per-loan ratios.

Semantics kept on purpose:

* A band is a first-match ``CASE``; values that match no branch, NULL included, fall to
  the last label (a NULL loan age is a '5+' loan, a NULL LTV is a high-LTV loan).
* Sums of cost parts are plain ``a + b + c``: a NULL part makes the row NULL and the row
  leaves the SUM/AVG that uses it.
* Every division is guarded with ``nullif(divisor, 0)``, so a zero divisor gives NULL
  instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Zero-balance codes that mark a loan as defaulted (disposed with a loss).
DEFAULT_CODES = ("03", "09")
PAID_OFF_CODE = "01"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: str | Column, dtype: str = "int") -> Column:
    """Text read as a whole number (optional sign, digits only); anything else is NULL."""
    c = col(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast(dtype))


def decimal_number(c: str | Column) -> Column:
    """Text read as a plain decimal number; anything else is NULL."""
    c = col(c)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def dlq(c: str | Column = "current_loan_delinquency_status") -> Column:
    """Months behind as a number; 'RA', empty text and NULL give NULL."""
    return whole_number(c)


def month_text_date(c: str | Column) -> Column:
    """A date stored as text, either 'yyyy-MM-dd' or 'yyyyMM' (first of that month)."""
    c = col(c)
    return F.coalesce(F.try_to_date(c, "yyyy-MM-dd"), F.try_to_date(c, "yyyyMM"))


def zb_date(c: str | Column = "zero_balance_effective_date") -> Column:
    """The zero-balance effective date; junk, empty or NULL text gives NULL."""
    return month_text_date(c)


def zb_month(c: str | Column = "zero_balance_effective_date") -> Column:
    """First day of the month in which a loan reached zero balance."""
    return F.trunc(zb_date(c), "MM")


def is_resolved() -> Column:
    """A row carries a zero-balance code (an empty code still counts)."""
    return F.col("zero_balance_code").isNotNull()


def is_default() -> Column:
    return F.col("zero_balance_code").isin(*DEFAULT_CODES)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return num / F.nullif(den, F.lit(0))


def pct(num: Column, den: Column) -> Column:
    """100 x num / den as a double, for a row count ``den`` of a present group (never 0).
    A global aggregate, which can see no rows at all, uses ``pct_of_all``."""
    return F.lit(100.0) * num / den


def pct_of_all(num: Column, den: Column) -> Column:
    """100 x num / den, NULL when den is 0 (a global aggregate over no rows)."""
    return F.lit(100.0) * num / F.nullif(den, F.lit(0))


def count_where(cond: Column) -> Column:
    """Rows where cond is true (NULL counts as false); bigint, 0 when none."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def total_expense() -> Column:
    """All five servicing expense parts of a performance row; NULL if any part is NULL."""
    return (F.col("legal_costs") + F.col("maintenance_preservation_costs")
            + F.col("taxes_insurance") + F.col("misc_expenses") + F.col("expenses"))


def property_cost() -> Column:
    """Legal plus maintenance cost of a loan; NULL if either is NULL."""
    return F.col("legal_costs") + F.col("maintenance_preservation_costs")


def carrying_cost() -> Column:
    """Legal, maintenance and taxes/insurance cost of a loan; NULL if any is NULL."""
    return property_cost() + F.col("taxes_insurance")


def loss_severity() -> Column:
    """actual_loss / original_upb, NULL when the original balance is 0 or NULL."""
    return safe_div(F.col("actual_loss"), F.col("original_upb"))


def recovery_ratio() -> Column:
    """(original_upb - actual_loss) / original_upb, NULL when the balance is 0 or NULL."""
    return safe_div(F.col("original_upb") - F.col("actual_loss"), F.col("original_upb"))


def cost_ratio() -> Column:
    """Carrying cost / original_upb."""
    return safe_div(carrying_cost(), F.col("original_upb"))


def risk_adjusted_yield() -> Column:
    """Aggregate: average original rate minus 100 x average loss severity."""
    return F.avg("original_interest_rate") - F.avg(loss_severity()) * F.lit(100.0)


def round_half_up(c: Column, digits: int) -> Column:
    """Decimal half-up rounding (Spark's ``round``)."""
    return F.round(c, digits)


def _band(value: Column, branches: list[tuple[Column, str]], otherwise: str) -> Column:
    expr = None
    for cond, label in branches:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


# ----- bands on the monthly performance table -------------------------------------------

# Labels below are output values and must stay exactly as written (en dashes, doubled
# percent signs and the '≤' sign included).

def dlq_bucket(d: Column | None = None) -> Column:
    """Delinquency depth of a delinquent row: 1-2, 3-4, 5-6 months, else 120+ days."""
    d = dlq() if d is None else d
    return _band(d, [(d.between(1, 2), "30 Days"), (d.between(3, 4), "60 Days"),
                     (d.between(5, 6), "90 Days")], "120+ Days")


def dlq_bucket_with_current(d: Column | None = None) -> Column:
    """As dlq_bucket, with 'Current' for 0; NULL depth falls to '120+ Days'."""
    d = dlq() if d is None else d
    return _band(d, [(d == 0, "Current"), (d.between(1, 2), "30 Days"),
                     (d.between(3, 4), "60 Days"), (d.between(5, 6), "90 Days")], "120+ Days")


def age_band_years(c: str = "loan_age") -> Column:
    """Loan age band of a performance row: under 1 year, 1 to 5 years, else 5+."""
    a = F.col(c)
    return _band(a, [(a < 12, "0–1 Year"), (a.between(12, 60), "1–5 Years")], "5+ Years")


def rate_band(c: str = "current_interest_rate") -> Column:
    r = F.col(c)
    return _band(r, [(r < 3, "<3%%"), (r.between(3, 5), "3–5%%"),
                     (r.between(5, 7), "5–7%%")], ">7%%")


def upb_band(c: str = "current_actual_upb") -> Column:
    u = F.col(c)
    return _band(u, [(u < 100000, "<100K"), (u.between(100000, 300000), "100K–300K"),
                     (u.between(300000, 600000), "300K–600K")], ">600K")


def remaining_maturity_band(c: str = "remaining_months_to_legal_maturity") -> Column:
    m = F.col(c)
    return _band(m, [(m <= 60, "Short Term (<=5yrs)"),
                     (m.between(61, 180), "Medium Term (5–15yrs)")], "Long Term (>15yrs)")


def ltv_risk_band(c: str = "estimated_ltv") -> Column:
    v = F.col(c)
    return _band(v, [(v < 80, "Low (<80%)"), (v.between(80, 95), "Medium (80–95%)")],
                 "High (>95%)")


def resolved_ltv_band(c: str = "estimated_ltv") -> Column:
    v = F.col(c)
    return _band(v, [(v < 80, "<80%%"), (v.between(80, 95), "80–95%%")], ">95%%")


# ----- bands on the one-row-per-loan table ----------------------------------------------

def remaining_term_band(c: str = "remaining_months_to_legal_maturity") -> Column:
    m = F.col(c)
    return _band(m, [(m <= 60, "≤5 yrs"), (m <= 120, "6-10 yrs"), (m <= 180, "11-15 yrs")],
                 ">15 yrs")


def loan_age_band(c: str = "loan_age") -> Column:
    a = F.col(c)
    return _band(a, [(a < 12, "0-1 yr"), (a.between(12, 36), "1-3 yr"),
                     (a.between(37, 60), "3-5 yr")], "5+ yr")


def original_ltv_band(c: str = "original_ltv") -> Column:
    v = F.col(c)
    return _band(v, [(v <= 60, "≤60"), (v <= 80, "61-80"), (v <= 90, "81-90")], ">90")


def dti_band(c: str = "original_dti_ratio") -> Column:
    v = F.col(c)
    return _band(v, [(v <= 35, "≤35"), (v <= 45, "36-45")], ">45")
