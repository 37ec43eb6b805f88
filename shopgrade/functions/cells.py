"""Parse manually entered spreadsheet cells as numbers and dates.

Cells are validated with regexes before casting, because Spark's casts accept malformed input such
as ``1d`` or ``2024-03-05 junk``.
"""

from string import ascii_lowercase, ascii_uppercase

# Supported number formats: 12.5%, $1,234.50, plain numbers and infinity.
_PERCENT = r"\A[0-9]+(\.[0-9]+)?%\z"
_CURRENCY = r"\A\$(?=.*[0-9])[0-9,]+(\.[0-9]{1,2})?\z"
_PLAIN = r"(?i)\A[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)\z"

# Supported date formats: 2024-03-05 [13:30:00], 2024/3/5, 3/5/2024 and Mar 5, 2024.
_DASHED = (
    r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
)
_SLASHED = r"\A[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"
_MONTH_FIRST = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_MONTH_NAME = r"\A[A-Za-z]{3} ([0-9]{1,2}), [0-9]{4}\z"
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
FIRST_YEAR, LAST_YEAR = 1678, 2261


def classify_number_format(cell: str) -> str:
    """Classify the cell's format as 'percent', 'currency', 'plain', or 'text' if non-numeric."""
    return f"""CASE WHEN {cell} RLIKE r'{_PERCENT}' THEN 'percent'
                    WHEN {cell} RLIKE r'{_CURRENCY}' THEN 'currency'
                    WHEN trim(replace({cell}, ',')) RLIKE r'{_PLAIN}' THEN 'plain'
                    ELSE 'text' END"""


def number(cell: str) -> str:
    """Parse the cell as a double, with percentages as fractions. Return null if non-numeric."""
    scale = f"CASE {classify_number_format(cell)} WHEN 'percent' THEN 100 WHEN 'text' THEN NULL ELSE 1 END"
    return f"(try_cast({_strip_number_symbols(cell)} AS DOUBLE) / {scale})"


def parse_amount(cell: str) -> str:
    """Parse a currency or plain cell as a decimal, rounding the raw digits half away from zero."""
    digits = _strip_number_symbols(cell)
    return f"""if({cell} RLIKE '[eE]',
                  try_cast(try_cast({digits} AS DOUBLE) AS DECIMAL(28, 4)),
                  try_cast({digits} AS DECIMAL(28, 4)))"""


def date(cell: str) -> str:
    """Parse the cell as a date. Return null for unsupported formats and invalid dates."""
    text = f"trim({cell})"
    # Avoid lower(): its Unicode tables take seconds to load on each new executor.
    month_abbr = f"translate(left({text}, 3), '{ascii_uppercase}', '{ascii_lowercase}')"
    month = f"find_in_set({month_abbr}, '{_MONTHS}')"
    day = f"regexp_extract({text}, r'{_MONTH_NAME}', 1)"
    iso = f"""CASE WHEN {text} RLIKE r'{_DASHED}' THEN {text}
                   WHEN {text} RLIKE r'{_SLASHED}' THEN replace({text}, '/', '-')
                   WHEN {text} RLIKE r'{_MONTH_FIRST}'
                        THEN regexp_replace({text}, r'{_MONTH_FIRST}', '$3-$1-$2')
                   WHEN {text} RLIKE r'{_MONTH_NAME}'
                        THEN concat(right({text}, 4), '-', {month}, '-', {day}) END"""
    year = f"regexp_extract({cell}, '[0-9]{{4}}', 0)"
    return f"if({year} BETWEEN '{FIRST_YEAR}' AND '{LAST_YEAR}', try_cast({iso} AS DATE), NULL)"


def _strip_number_symbols(cell: str) -> str:
    return f"trim(translate({cell}, '$,%', ''))"
