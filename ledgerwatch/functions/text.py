"""Narration and type text semantics as native Spark column expressions.

All matching runs inside the JVM (``contains``, ``lower``, ``regexp_extract``,
``substring_index``), so these expressions stay within whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Narration fragments that mark fee, tax and housekeeping postings (matched ignoring case).
NOISE_NOTE_FRAGMENTS = ("Fee\\", "VAT\\", "Small Balance", "AMF +", "bank ch", "BranchSweep",
                        "CHARGES ON CLIENT WITHDRAWAL")
# Transaction types (trimmed, lower-cased) that are housekeeping.
NOISE_TYPES = ("branch changed",)
# Channels (trimmed, lower-cased) that are housekeeping.
NOISE_CHANNELS = ("stamp duties", "pos transaction receivable")

# Reversal classes, in the order they are tested (all ignoring case).
SYSTEM_REVERSAL_MARKS = ("RVSL_", "RVSLBP_")
FREE_TEXT_REVERSAL_MARKS = ("RVSL\\", "RVSL-", "RVSL -", "Revers")
# Narration fragments that make a posting a reversal entry rather than an original.
REVERSAL_WORDS = ("rvsl", "revers")

# Category keywords, tested in order on the raw narration (case-sensitive).
CREDIT_KEYWORDS = (("LOANDIS", "Nano"), ("PSCRDBP", "POS"))
CREDIT_DEFAULT = "Inflow"
DEBIT_KEYWORDS = (("Repayment", "Loan Repayment"), ("ATPRCH", "Airtime"), ("DTPRCH", "Data"),
                  ("CTVPRCH", "Cable TV"), ("ETPRCH", "Electricity"))
DEBIT_DEFAULT = "Outflow"

# Free-text reversal token rules: trigger, start marker, terminator, in the order tried.
# The last trigger carries no token of its own: it points to configured references.
TOKEN_RULES = (
    (("RVSL\\",), "REP-", "\\|"),
    (("RVSL -", "RVSL-"), "ETRN_", "_"),
    (("Reversal: ",), "Reversal: ", "\n"),
    (("Reversal ",), "Reversal ", "\t"),
)
REFERENCE_TRIGGER = "reverse"

# The 14 pipe-separated narration fields, in order.
NARRATION_FIELDS = ("receiver_account", "receiver_name", "receiver_bank", "sender_account",
                    "sender_name", "sender_bank", "amount", "fee", "short_id", "reference",
                    "narration_time", "status", "type", "channel")
NARRATION_KEPT = ("receiver_account", "receiver_name", "receiver_bank", "sender_account",
                  "sender_name", "sender_bank", "narration_time")


def _any(cols) -> Column:
    return reduce(lambda a, b: a | b, cols)


def folded(col: str) -> Column:
    """Lower-cased text with null read as empty."""
    return F.lower(F.coalesce(F.col(col), F.lit("")))


def contains_any_ci(col: str, fragments) -> Column:
    # As an array's only element, the text is lower-cased once and not again for each fragment.
    return F.exists(F.array(folded(col)), lambda text: _any(text.contains(f.lower()) for f in fragments))


def is_noise() -> Column:
    """Fee, tax and housekeeping postings."""
    typ = F.lower(F.trim(F.coalesce(F.col("txn_type"), F.lit(""))))
    chan = F.lower(F.trim(F.coalesce(F.col("channel"), F.lit(""))))
    return (contains_any_ci("notes", NOISE_NOTE_FRAGMENTS)
            | typ.isin(*NOISE_TYPES) | chan.isin(*NOISE_CHANNELS))


def is_adjustment_type() -> Column:
    return folded("txn_type").contains("adjustment")


def reversal_class() -> Column:
    """``adjustment``, ``system``, ``free_text`` or null, first match wins."""
    return (F.when(is_adjustment_type(), F.lit("adjustment"))
            .when(contains_any_ci("notes", SYSTEM_REVERSAL_MARKS), F.lit("system"))
            .when(contains_any_ci("notes", FREE_TEXT_REVERSAL_MARKS), F.lit("free_text")))


def is_reversal_entry() -> Column:
    """Adjustments and every narration that mentions a reversal (wider than the classes)."""
    return is_adjustment_type() | contains_any_ci("notes", REVERSAL_WORDS)


def notes_category(amount: Column) -> Column:
    """Category from narration keywords and the sign of ``amount``; null for zero."""
    text = F.coalesce(F.col("notes"), F.lit(""))
    credit = F.lit(CREDIT_DEFAULT)
    for kw, cat in reversed(CREDIT_KEYWORDS):
        credit = F.when(text.contains(kw), F.lit(cat)).otherwise(credit)
    debit = F.lit(DEBIT_DEFAULT)
    for kw, cat in reversed(DEBIT_KEYWORDS):
        debit = F.when(text.contains(kw), F.lit(cat)).otherwise(debit)
    return F.when(amount > 0, credit).when(amount < 0, debit)


def reversal_id() -> Column:
    """The original's transaction id named by a system reversal, or null.

    Case-sensitive: the ``RVSL_`` form when that prefix is present (with no fallback),
    else the ``RVSLBP_`` form; ids beyond bigint name nothing.
    """
    notes = F.coalesce(F.col("notes"), F.lit(""))
    plain = F.regexp_extract(notes, r"RVSL_[A-Z]+_([0-9]+)", 1)
    bp = F.regexp_extract(notes, r"RVSLBP_[A-Z]+_([0-9]+)", 1)
    digits = F.when(notes.contains("RVSL_"), plain).otherwise(bp)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def reversal_token() -> Column:
    """The reference token a free-text reversal points to, or null (empty tokens dropped).

    The first trigger present decides; the token is the text after the first start
    marker, up to the terminator, a second start marker or the end of the text.
    """
    notes = F.col("notes")
    result = F.lit(None).cast("string")
    for triggers, start, term in reversed(TOKEN_RULES + (((REFERENCE_TRIGGER,), None, None),)):
        hit = _any(notes.contains(t) for t in triggers)
        if start is None:
            value = F.lit(None).cast("string")
        else:
            pos = F.instr(notes, start)
            rest = notes.substr(pos + F.lit(len(start)), F.lit(1 << 30))
            value = F.when(pos > 0, F.substring_index(F.substring_index(rest, term, 1), start, 1))
        result = F.when(hit, value).otherwise(result)
    return F.nullif(result, F.lit(""))


def first_trigger_is_reference() -> Column:
    """True when the plain ``reverse`` trigger is the first one a narration carries."""
    notes = F.coalesce(F.col("notes"), F.lit(""))
    earlier = _any(notes.contains(t) for triggers, _, _ in TOKEN_RULES for t in triggers)
    return notes.contains(REFERENCE_TRIGGER) & ~earlier


def without_backslashes(col: str = "notes") -> Column:
    return F.regexp_replace(F.col(col), r"\\", "")


def narration_fields(clean_notes: Column) -> dict[str, Column]:
    """The counterparty fields and narration time; all null below 14 fields."""
    parts = F.split(clean_notes, r"\|", -1)
    full = F.size(parts) >= len(NARRATION_FIELDS)
    return {name: F.when(full, parts.getItem(NARRATION_FIELDS.index(name)))
            for name in NARRATION_KEPT}
