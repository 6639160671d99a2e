"""Parse dates in common formats and shift them while preserving the original format."""

import re
from collections.abc import Callable
from datetime import date

# Month names in English, German, French and Spanish.
MONTHS = {
    "en": "january february march april may june july august september october november december",
    "de": "januar februar märz april mai juni juli august september oktober november dezember",
    "fr": "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
    "es": "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre "
    "diciembre",
}
# Date format for each language. The resulting patterns are mutually exclusive.
DATE_TEMPLATES = {
    "en": "(?:{day}{ending} {month}|{month} {day}{ending}),? {year}",
    "de": r"{day}\. {month} {year}",
    "fr": "{day} {month} {year}",
    "es": "{day} de {month} de {year}",
}
DATE_PART_PATTERNS = {
    "day": "[0-9]{1,2}",
    "ending": "(?:st|nd|rd|th)?",
    "year": "[0-9]{4}",
}
TEXT_DATE_PATTERNS = {
    language: f"(?iu:{template})".format(
        month=f"(?:{MONTHS[language].replace(' ', '|')})", **DATE_PART_PATTERNS
    )
    for language, template in DATE_TEMPLATES.items()
}
NUMERIC_DATE_PATTERN = r"\d{4}[-/]\d\d[-/]\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}"
DATE_PATTERN = "|".join([NUMERIC_DATE_PATTERN, *TEXT_DATE_PATTERNS.values()])


def rewrite_date(value: str, shift_date: Callable[[date], date]) -> str:
    """Shift a date string that matches `DATE_PATTERN`. Raise ValueError if the date is invalid."""
    for language, pattern in TEXT_DATE_PATTERNS.items():
        if re.fullmatch(pattern, value):
            return _rewrite_text_date(value, MONTHS[language].split(), shift_date)
    return _rewrite_numeric_date(value, shift_date)


def date_format_signature(value: date) -> tuple[bool, bool, bool]:
    """Return the properties a shift must preserve to keep field widths and parse order stable."""
    return value.month < 10, value.day < 10, value.day <= 12


def _rewrite_numeric_date(value: str, shift_date: Callable[[date], date]) -> str:
    """Shift a numeric date. Slashes imply month-first where possible; dots imply day-first."""
    fields = re.findall(r"\d+", value)
    if len(fields[0]) == 4:
        field_names = "year", "month", "day"
    elif "/" in value and int(fields[0]) <= 12:
        field_names = "month", "day", "year"
    else:
        field_names = "day", "month", "year"
    shifted = shift_date(date(**dict(zip(field_names, map(int, fields), strict=True))))
    shifted_fields = (getattr(shifted, name) for name in field_names)
    return re.sub(
        r"\d+", lambda match: f"{next(shifted_fields):0{len(match[0])}}", value
    )


def _rewrite_text_date(
    value: str, months: list[str], shift_date: Callable[[date], date]
) -> str:
    day, year = re.findall(r"\d+", value)
    [month] = [word for word in re.findall(r"\w+", value) if word.lower() in months]
    shifted = shift_date(date(int(year), months.index(month.lower()) + 1, int(day)))
    replacements = {
        day: f"{shifted.day:0{len(day)}}",
        month.lower(): months[shifted.month - 1],
        year: str(shifted.year),
        **dict.fromkeys(["st", "nd", "rd", "th"], _ordinal_ending(shifted.day)),
    }

    def replace_preserving_case(match: re.Match) -> str:
        token = replacements.get(match[0].lower(), match[0])
        return (
            token.upper()
            if match[0].isupper()
            else token.title() if match[0].istitle() else token
        )

    return re.sub(r"\d+|[^\W\d]+", replace_preserving_case, value)


def _ordinal_ending(day: int) -> str:
    return "th" if 11 <= day <= 13 else {1: "st", 2: "nd", 3: "rd"}.get(day % 10, "th")
