"""SQL fragments shared by the result SQL of the jobs (DuckDB dialect, RE2 patterns)."""

# The Unicode White_Space characters as an RE2 class (same set as bobbin.functions.text).
WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def blank(x: str) -> str:
    return f"({x} IS NULL OR {trim(x)} = '')"


def token(x: str) -> str:
    """Trimmed text, null when blank or 'nan' in any case."""
    return f"CASE WHEN {trim(x)} <> '' AND lower({trim(x)}) <> 'nan' THEN {trim(x)} END"
