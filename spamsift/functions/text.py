"""Column expressions for message text: masking, cleaning, sizes and flags.

Everything here is a plain ``Column`` built from Spark's JVM functions, so it
fuses into the scan's whole-stage code and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spamsift.functions import patterns as P


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_entities_expr(text: str | Column) -> Column:
    """Lower-case, then replace links, e-mails and phones, in that order.

    NULL becomes "".
    """
    t = F.lower(F.coalesce(_col(text), F.lit("")))
    t = F.regexp_replace(t, P.URL, P.URL_TOKEN)
    t = F.regexp_replace(t, P.EMAIL_MASK, P.EMAIL_TOKEN)
    t = F.regexp_replace(t, P.PHONE, P.PHONE_TOKEN)
    return t


def clean_masked_expr(masked: Column) -> Column:
    """Symbols to spaces, whitespace runs to one blank, ends trimmed."""
    t = F.regexp_replace(masked, P.SYMBOL, " ")
    t = F.regexp_replace(t, P.WS_RUN, " ")
    return F.trim(t)


def normalize_text_expr(text: str | Column) -> Column:
    """Model input text: masked entities, no symbols, single blanks.

    Masking runs after lower-casing, so placeholders survive as bare upper-case
    ``URL``, ``EMAIL`` and ``PHONE``; cleaning twice is therefore not the same
    as cleaning once.
    """
    return clean_masked_expr(mask_entities_expr(text))


def tokenize_expr(text: str | Column, min_len: int = 2) -> Column:
    """Tokens of the cleaned text with at least ``min_len`` code points."""
    parts = F.split(normalize_text_expr(text), " ")
    return F.filter(parts, lambda s: F.length(s) >= min_len)


def length_expr(text: str | Column) -> Column:
    """Code-point length; NULL stays NULL."""
    return F.length(_col(text))


def words_expr(text: str | Column) -> Column:
    """Number of maximal non-blank runs; NULL stays NULL."""
    c = _col(text)
    return F.when(c.isNotNull(), F.regexp_count(c, F.lit(P.NONWS_RUN)))


def has_url_expr(text: str | Column) -> Column:
    """Case-sensitive link test on raw text (NULL stays NULL)."""
    return _col(text).rlike(P.URL)


def has_phone_expr(text: str | Column) -> Column:
    return _col(text).rlike(P.PHONE)


def has_email_expr(text: str | Column) -> Column:
    """ASCII address shape; the cheap ``contains('@')`` guard runs first."""
    c = _col(text)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        c.contains("@") & c.rlike(P.EMAIL_STRICT)
    )


def has_link_loose_expr(text: str | Column) -> Column:
    """The audit's loose link flag: http, www, .com, .kr or .net, any case."""
    return _col(text).rlike(P.LINK_LOOSE)


def binarize_label_expr(label: str | Column, ham: str = "비스팸",
                        keep_null: bool = False) -> Column:
    """0 for the exact not-spam class, 1 for anything else.

    A missing label counts as spam unless ``keep_null`` is set, in which case
    it stays NULL.
    """
    c = _col(label)
    e = F.when(c == F.lit(ham), F.lit(0)).otherwise(F.lit(1))
    if keep_null:
        e = F.when(c.isNull(), F.lit(None).cast("int")).otherwise(e)
    return e.cast("int")


def normalize_sender_expr(sender: str | Column) -> Column:
    """Phone-number key: blanks and hyphens removed, leading +82 as 0."""
    s = F.regexp_replace(_col(sender), f"[{P.WS_CHARS}-]", "")
    return F.regexp_replace(s, r"^\+82", "0")


def normalize_options_expr(text: str | Column, remove_urls: bool = True,
                           numbers: str = "num",
                           stop_words: tuple[str, ...] | list[str] = ("광고", "무료", "the")
                           ) -> Column:
    """Optional cleaning variants before tokenising.

    Links and e-mails are deleted (``remove_urls``) or masked; digit runs are
    kept, deleted (``numbers='remove'``) or replaced by `` NUM ``
    (``numbers='num'``); then the usual cleaning; finally stop words are
    dropped and the tokens re-joined with single blanks.
    """
    if numbers not in ("keep", "remove", "num"):
        raise ValueError("numbers must be 'keep', 'remove' or 'num'")
    t = F.lower(F.coalesce(_col(text), F.lit("")))
    if remove_urls:
        t = F.regexp_replace(t, P.URL, "")
        t = F.regexp_replace(t, P.EMAIL_MASK, "")
    else:
        t = F.regexp_replace(t, P.URL, P.URL_TOKEN)
        t = F.regexp_replace(t, P.EMAIL_MASK, P.EMAIL_TOKEN)
    if numbers == "remove":
        t = F.regexp_replace(t, f"{P.DIGIT}+", "")
    elif numbers == "num":
        t = F.regexp_replace(t, f"{P.DIGIT}+", " NUM ")
    t = clean_masked_expr(t)
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else None
    toks = F.split(t, " ")
    toks = F.filter(toks, lambda s: s != "")
    if stops is not None:
        toks = F.filter(toks, lambda s: ~F.array_contains(stops, s))
    return F.array_join(toks, " ")
