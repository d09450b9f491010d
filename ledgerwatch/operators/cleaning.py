"""Raw postings to the cleaned, enriched ledger.

The cleaning order matters: noise, reversal classes, tokens and categories all read
the raw narration; backslashes are removed only when the counterparties are parsed.
Cleaning covers the whole input before any period is cut, so a reversal booked after
a reporting period still reverses its original.

Plan shape: one exchange on ``txn_id`` deduplicates the export (identical copies share
a ``txn_id``), and the original postings keep that partitioning through the status
and loan joins, which are keyed on ``txn_id`` as well.  Adjustment keys and reversal
ids are small sets derived from the reversal entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.config import ScreenConfig
from ledgerwatch.functions import text
from ledgerwatch.operators.containment import texts_containing
from ledgerwatch.session import materialise

POSTING_COLUMNS = ["txn_id", "account_id", "booked_at", "signed_amount", "balance", "notes",
                   "txn_type", "channel", "product"]

LEDGER_COLUMNS = ["txn_id", "account_id", "booked_at", "balance", "notes", "channel", "product",
                  "status", "category", "ledger_type", "amount", "txn_date", "txn_hour",
                  "receiver_account", "receiver_name", "receiver_bank", "sender_account",
                  "sender_name", "sender_bank", "narration_time"]

ENRICHED_COLUMNS = LEDGER_COLUMNS + ["opened_at", "tier"]

OPENED_AT_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"


# ---------------------------------------------------------------- dimension and loans

def loan_categories(loans: DataFrame) -> DataFrame:
    """One category per transaction id: the least in byte order when several differ."""
    return loans.groupBy("txn_id").agg(F.min("loan_category").alias("loan_category"))


def tag_loans(postings: DataFrame, loans: DataFrame) -> DataFrame:
    """Each distinct posting's loan category, null when it is no loan disbursement."""
    ids = postings.select("txn_id", "account_id").dropDuplicates(["txn_id"])
    return ids.join(loan_categories(loans), "txn_id", "left") \
        .select("txn_id", "account_id", "loan_category")


def account_dimension(signups: DataFrame, profiles: DataFrame) -> DataFrame:
    """Sign-ups (copies collapsed) left-joined to profiles, with the opening time parsed."""
    accounts = signups.select("account_id", "opened_at").dropDuplicates(["account_id"])
    opened = F.when(F.col("opened_at").rlike(OPENED_AT_FORM),
                    F.regexp_replace("opened_at", "T", " ").try_cast("timestamp_ntz"))
    accounts = accounts.select("account_id", opened.alias("opened_at"))
    prof = profiles.select("account_id", "tier", "business_line", "identity_id")
    return accounts.join(prof, "account_id", "left") \
        .select("account_id", "opened_at", "tier", "business_line", "identity_id")


# ---------------------------------------------------------------- noise and reversal entries

def drop_noise(postings: DataFrame) -> DataFrame:
    """Distinct postings that are not fees, taxes or housekeeping."""
    return postings.select(*POSTING_COLUMNS).filter(~text.is_noise()).dropDuplicates(["txn_id"])


def classify_reversals(postings: DataFrame) -> DataFrame:
    """Reversal-like postings labelled ``adjustment``, ``system`` or ``free_text``."""
    return _classified(drop_noise(postings)).select("txn_id", "account_id", "reversal_class")


def _classified(noise_free: DataFrame) -> DataFrame:
    return noise_free.withColumn("reversal_class", text.reversal_class()) \
        .filter(F.col("reversal_class").isNotNull())


def drop_reversal_entries(postings: DataFrame) -> DataFrame:
    """Original postings only: no adjustment and no narration mentioning a reversal."""
    return _originals(drop_noise(postings))


def _originals(noise_free: DataFrame) -> DataFrame:
    return noise_free.filter(~text.is_reversal_entry())


def _abs_key(df: DataFrame) -> DataFrame:
    return df.withColumn("abs_amount", F.abs("signed_amount"))


def adjustment_keys(noise_free: DataFrame) -> DataFrame:
    adj = _classified(noise_free).filter(F.col("reversal_class") == "adjustment")
    return _abs_key(adj).select("account_id", "booked_at", "abs_amount").distinct()


_KEY = ["account_id", "booked_at", "abs_amount"]


def _match_adjustments(noise_free: DataFrame) -> DataFrame:
    return _abs_key(_originals(noise_free)).join(adjustment_keys(noise_free), _KEY, "left_semi") \
        .select("txn_id", "account_id")


def match_adjustments(postings: DataFrame) -> DataFrame:
    """Originals reversed by an adjustment with the same account, time and absolute amount."""
    return _match_adjustments(materialise(drop_noise(postings)))


def _system_reversals(noise_free: DataFrame) -> DataFrame:
    system = _abs_key(_classified(noise_free).filter(F.col("reversal_class") == "system"))
    uncovered = system.join(adjustment_keys(noise_free), _KEY, "left_anti")
    return uncovered.select("txn_id", "account_id", "notes",
                            text.notes_category(-F.col("signed_amount")).alias("category"))


def system_reversals(postings: DataFrame) -> DataFrame:
    """System reversal entries not covered by an adjustment, with the category they carry."""
    return _system_reversals(materialise(drop_noise(postings)))


def _named_ids(noise_free: DataFrame) -> DataFrame:
    named = _system_reversals(noise_free).select(
        text.reversal_id().alias("named_id"), F.col("txn_id").alias("reversal_txn_id"))
    return named.filter(F.col("named_id").isNotNull()) \
        .groupBy("named_id").agg(F.min("reversal_txn_id").alias("reversal_txn_id"))


def _match_reversal_ids(noise_free: DataFrame) -> DataFrame:
    named = _named_ids(noise_free).withColumnRenamed("named_id", "txn_id")
    return _originals(noise_free).select("txn_id", "account_id").join(named, "txn_id")


def match_reversal_ids(postings: DataFrame) -> DataFrame:
    """Originals named by id in a system reversal, with the smallest naming reversal."""
    return _match_reversal_ids(materialise(drop_noise(postings)))


def _reversal_tokens(noise_free: DataFrame, config: ScreenConfig | None) -> DataFrame:
    free = _classified(noise_free).filter(F.col("reversal_class") == "free_text")
    tokens = free.select(text.reversal_token().alias("token")).filter(F.col("token").isNotNull())
    refs = tuple(r for r in (config.reverse_references if config else ()) if r)
    if refs:
        pointed = free.filter(text.first_trigger_is_reference()).select(
            F.explode(F.array(*[F.lit(r) for r in refs])).alias("token"))
        tokens = tokens.unionByName(pointed)
    return tokens.distinct()


def reversal_tokens(postings: DataFrame, config: ScreenConfig | None = None) -> DataFrame:
    """Distinct reference tokens that free-text reversal entries point to."""
    return _reversal_tokens(drop_noise(postings), config)


def token_matches(originals: DataFrame, tokens: DataFrame, config: ScreenConfig | None) -> DataFrame:
    """Transaction ids of originals whose narration contains any token (case-sensitive)."""
    return token_pairs(originals, tokens, config).select("txn_id").distinct()


def token_pairs(originals: DataFrame, tokens: DataFrame, config: ScreenConfig | None) -> DataFrame:
    """``(txn_id, token)`` for every original whose narration contains the token.

    The tokens are stored first, since the search reads them several times."""
    words = materialise(tokens.select(F.col("token").alias("word")))
    texts = originals.select(F.col("txn_id").alias("id"), F.col("notes").alias("text"))
    found = texts_containing(texts, words, config.token_key_length if config else 32)
    return found.select(F.col("id").alias("txn_id"), F.col("word").alias("token"))


def reversed_outright(originals: DataFrame, entries: DataFrame, config: ScreenConfig | None) -> DataFrame:
    """Ids of ``originals`` that ``entries`` reverse whatever else is booked: by adjustment key
    or by a free-text token in the narration (both tables: distinct, noise-free postings)."""
    by_adjustment = _abs_key(originals).join(adjustment_keys(entries), _KEY, "left_semi").select("txn_id")
    return by_adjustment.unionByName(token_matches(originals, _reversal_tokens(entries, config), config))


def named_by_system(entries: DataFrame) -> DataFrame:
    """Ids named in the system reversals among ``entries``, with each reversal's own key."""
    system = _classified(entries).filter(F.col("reversal_class") == "system")
    return _abs_key(system).select(text.reversal_id().alias("named_id"), *_KEY).filter("named_id is not null")


def uncovered(named: DataFrame, keys: DataFrame) -> DataFrame:
    """The ids in ``named`` that count: an adjustment with a system reversal's key voids it."""
    return named.join(keys, _KEY, "left_anti").select(F.col("named_id").alias("txn_id"))


def reversal_entries(noise_free: DataFrame) -> DataFrame:
    """The few postings that can reverse others, stored, since each way to reverse reads them."""
    return materialise(noise_free.filter(text.is_reversal_entry()))


def _reversed_ids(noise_free: DataFrame, config: ScreenConfig | None) -> DataFrame:
    entries = reversal_entries(noise_free)
    return reversed_outright(_originals(noise_free), entries, config) \
        .unionByName(uncovered(named_by_system(entries), adjustment_keys(entries))) \
        .distinct().withColumn("is_reversed", F.lit(True))


def _with_status(noise_free: DataFrame, config: ScreenConfig | None) -> DataFrame:
    status = F.when(F.col("is_reversed"), F.lit("reversed")).otherwise(F.lit("successful"))
    return _originals(noise_free).join(_reversed_ids(noise_free, config), "txn_id", "left") \
        .withColumn("status", status).drop("is_reversed")


def resolve_status(postings: DataFrame, config: ScreenConfig | None = None) -> DataFrame:
    """``reversed`` or ``successful`` for every original posting."""
    return _with_status(materialise(drop_noise(postings)), config).select("txn_id", "account_id", "status")


# ---------------------------------------------------------------- category and narration

def _with_category(originals: DataFrame, loans: DataFrame) -> DataFrame:
    return originals.join(loan_categories(loans), "txn_id", "left").withColumn(
        "category", F.coalesce(F.col("loan_category"), text.notes_category(F.col("signed_amount"))))


def categorize(postings: DataFrame, loans: DataFrame) -> DataFrame:
    """Business category of every original: loan register first, then narration keywords."""
    return _with_category(drop_reversal_entries(postings), loans) \
        .select("txn_id", "account_id", "category")


def _parsed(df: DataFrame) -> DataFrame:
    clean = text.without_backslashes("notes")
    df = df.withColumn("notes", clean)
    return df.withColumns(text.narration_fields(F.col("notes")))


def parse_narration(postings: DataFrame) -> DataFrame:
    """Counterparties and narration time from the pipe-separated narration."""
    return _parsed(drop_reversal_entries(postings)).select(
        "txn_id", "notes", *text.NARRATION_KEPT)


# ---------------------------------------------------------------- the cleaned ledger

def clean_ledger(postings: DataFrame, loans: DataFrame, config: ScreenConfig | None = None) -> DataFrame:
    """Original postings with status, category, counterparties and derived fields.

    The distinct, noise-free postings feed six branches (originals, adjustment keys,
    system reversals, reversal ids, tokens and the token probe), so they are
    deduplicated once and materialised; every branch reads that result."""
    noise_free = materialise(drop_noise(postings))
    return ledger_rows(_with_status(noise_free, config), loans)


def ledger_rows(originals_with_status: DataFrame, loans: DataFrame) -> DataFrame:
    """Cleaned-ledger rows from original postings that already carry ``status``."""
    df = _with_category(originals_with_status, loans)
    df = df.withColumns({
        "ledger_type": F.when(F.col("signed_amount") < 0, F.lit("debit")).otherwise(F.lit("credit")),
        "amount": F.abs("signed_amount"),
        "txn_date": F.to_date("booked_at"),
        "txn_hour": F.hour("booked_at"),
    })
    return _parsed(df).select(*LEDGER_COLUMNS)


def enrich_ledger(ledger: DataFrame, dimension: DataFrame) -> DataFrame:
    """The cleaned ledger with each account's opening time and tier (null when unknown)."""
    dim = dimension.select("account_id", "opened_at", "tier")
    return ledger.join(dim, "account_id", "left").select(*ENRICHED_COLUMNS)


def screening_ledger(ledger: DataFrame, dimension: DataFrame) -> DataFrame:
    """The enriched ledger plus the profile attributes the rules read (business line,
    identity), attached with the same single join."""
    dim = dimension.select("account_id", "opened_at", "tier", "business_line", "identity_id")
    return ledger.join(dim, "account_id", "left").select(
        *ENRICHED_COLUMNS, "business_line", "identity_id")
