"""The shared patterns as DuckDB (RE2) regexes, for reference SQL.

RE2 has no look-behind, so the e-mail mask uses its plain form, which finds
the same matches because every match starts at a token start.
"""

from spamsift.functions import patterns as P

URL = P.URL
PHONE = P.PHONE
EMAIL_MASK = P.EMAIL_MASK_PLAIN
EMAIL_STRICT = P.EMAIL_STRICT
LINK_LOOSE = P.LINK_LOOSE
SYMBOL = P.SYMBOL
WS = P.WS
WS_RUN = P.WS_RUN
NONWS_RUN = P.NONWS_RUN


def masked(col: str) -> str:
    """SQL for the masked text of ``col``."""
    t = f"lower(coalesce({col}, ''))"
    t = f"regexp_replace({t}, '{URL}', '[URL]', 'g')"
    t = f"regexp_replace({t}, '{EMAIL_MASK}', '[EMAIL]', 'g')"
    return f"regexp_replace({t}, '{PHONE}', '[PHONE]', 'g')"


def cleaned(col: str) -> str:
    """SQL for the normalised text of ``col``."""
    return f"trim(regexp_replace(regexp_replace({masked(col)}, '{SYMBOL}', ' ', 'g'), '{WS_RUN}', ' ', 'g'))"


def words(col: str) -> str:
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE len(regexp_extract_all({col}, '{NONWS_RUN}')) END"


def sender_norm(col: str) -> str:
    return f"regexp_replace(regexp_replace({col}, '[{P.WS_CHARS}-]', '', 'g'), '^\\+82', '0')"


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"
