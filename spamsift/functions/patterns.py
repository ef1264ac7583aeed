"""Regular-expression building blocks shared by every text operator.

Java's ``\\w``, ``\\s`` and ``\\d`` are ASCII-only, so a naive pattern breaks on
Korean and full-width text.  The classes below spell out the Unicode sets the
screening rules are defined over.  They are written for Java regexes (Spark)
and stay valid for RE2 (DuckDB), except where noted.
"""

# Character classes (bodies without brackets so they can be combined).
WORD_CHARS = r"\p{L}\p{N}_"                      # letters, numbers, underscore
WS_CHARS = r"\t-\r\x1c-\x20\x85\p{Z}"            # whitespace as Python sees it

WORD = f"[{WORD_CHARS}]"
WS = f"[{WS_CHARS}]"
NONWS = f"[^{WS_CHARS}]"
DIGIT = r"\p{Nd}"

# Links: scheme or www prefix, then a run of non-blank characters.
URL = rf"https?://{NONWS}+|www\.{NONWS}+"
URL_ANY_CASE = f"(?i)(?:{URL})"
# The audit's loose link test: any of these substrings, ignoring case.
LINK_LOOSE = r"(?i)http|www|\.com|\.kr|\.net"

# E-mail as masked: a blank-free token holding '@'.  The look-behind anchors
# matches at token starts, which gives the same matches as the plain form but
# avoids quadratic backtracking on long tokens.
EMAIL_MASK = rf"(?<!{NONWS}){NONWS}+@{NONWS}+"
EMAIL_MASK_PLAIN = rf"{NONWS}+@{NONWS}+"          # RE2 has no look-behind
# E-mail as flagged on raw text: ASCII address shape.
EMAIL_STRICT = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# Korean phone numbers, no boundaries: 2-4, 3-4 and 4 digits, each gap an
# optional hyphen or one blank.
PHONE = rf"{DIGIT}{{2,4}}(?:-|{WS})?{DIGIT}{{3,4}}(?:-|{WS})?{DIGIT}{{4}}"

# Placeholders written by masking.
URL_TOKEN = "[URL]"
EMAIL_TOKEN = "[EMAIL]"
PHONE_TOKEN = "[PHONE]"

# Anything that is neither a word character nor whitespace.
SYMBOL = f"[^{WORD_CHARS}{WS_CHARS}]"
WORD_RUN = f"{WORD}+"
WORD_RUN_2 = f"{WORD}{{2,}}"
NONWS_RUN = f"{NONWS}+"
WS_RUN = f"{WS}+"
