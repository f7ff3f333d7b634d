"""Pseudonymise PII with surrogate values, using only built-in Spark functions.

Mentions are deduplicated into entities across the corpus. Each entity gets a surrogate of the same type, generated from
a keyed hash. A candidate that collides with a real entity or another entity's surrogate is rejected and regenerated.
All mentions of an entity therefore share one surrogate, and distinct entities stay distinct. Joins are salted to handle
skew from heavily duplicated texts and frequently mentioned entities.
"""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sha2,
    split,
    struct,
    unhex,
    when,
)

from loanlens.llm import entities
from loanlens.llm.entities import SurrogateAttempt, dispatch_by_kind
from loanlens.llm.person_names import FEMALE, MALE
from loanlens.llm.staging import store, materialise_and_count
from loanlens.operators.joins import lookup_join
from loanlens.storage import scratch

RETRIES_PER_LEVEL = 8
MAX_LEVELS = 24


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per mention in each text, with its ``position``, ``kind``, ``identity`` and ``gender``."""
    text, mention = col("text"), col("mention")
    titled_names = (
        entities.extract_titled_given_names(text, gender).alias(gender)
        for gender in (FEMALE, MALE)
    )
    matches = texts.select(
        "digest",
        *titled_names,
        regexp_extract_all(text, col("pattern"), 0).alias("matches"),
    )
    exploded = matches.select("*", posexplode("matches").alias("position", "mention"))
    return exploded.withColumn("kind", entities.classify_mention(mention)).select(
        *("digest", "position", "mention", "kind"),
        dispatch_by_kind(col("kind"), lambda kind: kind.identity(mention)).alias(
            "identity"
        ),
        entities.infer_gender(
            mention, {gender: col(gender) for gender in (FEMALE, MALE)}
        ).alias("gender"),
    )


def _resolve_surrogate_collisions(
    pending: DataFrame, used: DataFrame, secret: str, level: int
) -> DataFrame:
    """Return each entity's first candidate surrogate that is neither in ``used`` nor lost to a higher-priority claim."""
    attempts = pending.withColumn(
        "try", explode(lit(list(range(RETRIES_PER_LEVEL if level else 1))))
    )
    seed = sha2(concat_ws("|", lit(secret), lit(level), "try", "kind", "identity"), 256)
    attempt = SurrogateAttempt(
        col("identity"), col("gender"), col("seed"), lit(secret), level
    )
    surrogate = dispatch_by_kind(col("kind"), lambda kind: kind.surrogate(attempt))
    candidates = attempts.withColumn("seed", seed).select(
        "kind", "identity", "try", surrogate.alias("surrogate")
    )
    claims = candidates.unionByName(
        used.withColumn("try", lit(-1)), allowMissingColumns=True
    )
    first_claims = claims.groupBy("kind", "surrogate").agg(
        F.min(struct("try", "identity")).alias("claim")
    )
    accepted = first_claims.filter("claim.try >= 0")
    return accepted.groupBy("kind", "claim.identity").agg(
        min_by("surrogate", "claim.try").alias("surrogate")
    )


def _assign_surrogates(mentions: DataFrame, secret: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each (``kind``, ``identity``) pair."""
    originals, remaining = materialise_and_count(
        mentions.groupBy("kind", "identity").agg(F.min("gender").alias("gender")),
        "entities",
    )
    reserved = originals.select("kind", col("identity").alias("surrogate"))
    accepted, count = materialise_and_count(
        _resolve_surrogate_collisions(originals, reserved, secret, 0), "surrogates"
    )
    for level in range(1, MAX_LEVELS):
        if not (remaining := remaining - count):
            return accepted
        pending = store(
            originals.join(accepted, ["kind", "identity"], "anti"), "waiting"
        )
        used = reserved.union(accepted.select("kind", "surrogate"))
        batch, count = materialise_and_count(
            _resolve_surrogate_collisions(pending, used, secret, level), "surrogates"
        )
        accepted = accepted.union(batch)
    raise ValueError(
        "the corpus has more entities of one kind than there are surrogates"
    )


def with_surrogates(
    docs: DataFrame,
    secret: str,
    text_col: str = "text",
    count: str | None = "n_replaced",
) -> DataFrame:
    """Replace e-mail and IP addresses, phone, card, bank account and national id numbers, and names in each full text.

    Surrogates preserve format, script and the gender of given names, and have valid check digits. Once a person is
    detected in a text, each word of the name is replaced throughout that text. Output is deterministic for a given
    secret and corpus, regardless of partitioning. The query plan contains a digest of the secret, so protect plans and
    event logs.

    ``count`` names the column to add or overwrite with the number of replaced mentions; pass None to omit it. All rows
    and other columns are preserved, and no key column is required. Texts without PII, including null and empty ones,
    are unchanged, and are shuffled only if they contain a name, an ``@`` or a long number.
    """
    rows = docs.select(struct("*").alias("row")).withColumn(
        "text", col("row")[text_col].cast("string")
    )
    may_have_pii = entities.may_have_mentions(col("text"))
    with scratch(docs.sparkSession) as persist:
        annotated = rows.filter(may_have_pii).select(
            "row",
            monotonically_increasing_id().alias("number"),
            unhex(sha2("text", 256)).alias("digest"),
            entities.mention_pattern(col("text")).alias("pattern"),
        )
        candidate_docs = persist(annotated, "suspects").withColumn(
            "text", col("row")[text_col].cast("string")
        )
        mentions = store(_extract_mentions(candidate_docs).distinct(), "mentions")
        surrogates = _assign_surrogates(
            mentions, hashlib.sha256(secret.encode()).hexdigest()
        )
        formatted = dispatch_by_kind(
            col("kind"), lambda kind: kind.written(col("mention"), col("surrogate"))
        )
        matched = lookup_join(
            mentions, surrogates, ["kind", "identity"], spread_by="digest"
        )
        replaced = matched.select("digest", "position", formatted.alias("new"))
        sorted_replacements = array_sort(collect_list(struct("position", "new")))["new"]
        replacements = persist(
            replaced.groupBy("digest").agg(sorted_replacements.alias("new")),
            "replacements",
        )

    rewritten = entities.interleave(split("text", col("pattern")), col("new"))
    pseudonymised = lookup_join(
        candidate_docs, replacements, "digest", "left", spread_by="number"
    ).select(
        "row",
        when(isnull("new"), col("text")).otherwise(rewritten).alias("text"),
        coalesce(array_size("new"), lit(0)).alias("count"),
    )
    result = (
        rows.filter(~may_have_pii)
        .withColumn("count", lit(0))
        .unionByName(pseudonymised)
    )
    column_names = (docs.drop(count) if count else docs).columns
    columns = [
        (col("text") if name == text_col else col("row")[name]).alias(name)
        for name in column_names
    ]
    return result.select(
        *columns, *([col("count").cast("long").alias(count)] if count else [])
    )
