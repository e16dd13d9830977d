"""DuckDB SQL equivalents of the text parsing functions, used to build each package's reference queries."""


def trimmed(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def label(text: str) -> str:
    return f"nullif({trimmed(text)}, '')"


def trimmed_if_matches(text: str, pattern: str) -> str:
    """Build SQL that returns the trimmed text if it fully matches the pattern, and null otherwise."""
    return f"nullif(regexp_extract({trimmed(text)}, '^(?:{pattern})$'), '')"


_UNSIGNED_NUMBER_PATTERN = r"[0-9]{1,12}(?:\.[0-9]{1,6})?"


def number(text: str) -> str:
    return f"CAST({trimmed_if_matches(text, '-?' + _UNSIGNED_NUMBER_PATTERN)} AS DECIMAL(18, 6))"


def money(text: str, signed: bool = True) -> str:
    cleaned = trimmed_if_matches(
        f"regexp_replace({text}, '[$,]', '', 'g')",
        rf"-?{_UNSIGNED_NUMBER_PATTERN}|\({_UNSIGNED_NUMBER_PATTERN}\)|-",
    )
    magnitude = f"round(CAST('0' || trim({cleaned}, '(-)') AS DECIMAL(20, 6)), 2)"
    paren_factor, minus_factor = (-1, -1) if signed else (1, 0)
    sign = f"CASE left({cleaned}, 1) WHEN '(' THEN {paren_factor} WHEN '-' THEN {minus_factor} ELSE 1 END"
    return f"CAST({magnitude} * {sign} AS DECIMAL(18, 2))"
