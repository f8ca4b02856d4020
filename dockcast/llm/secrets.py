"""Credentials in documents, judged by how widely each is spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockcast.llm.columns import without

# Kind: pattern of a candidate, group that holds the secret, fewest characters of the group.
# The first three kinds are secrets by form; "owned" ones are any long mixed strings.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "owned": (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[a-z0-9_-]*+[A-Z])[A-Za-z0-9_-]{20,}", 0, 20),
}


def _candidates(text: Column) -> Column:
    """All candidates of all kinds: kind, characters before it since the last one, and itself."""

    def of(kind: int, pattern: str) -> Column:
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        return F.zip_with(
            F.split(text, pattern, -1),
            found,
            lambda gap, match: F.struct(F.lit(kind).alias("kind"), F.length(gap).alias("gap"), match.alias("found")),
        )

    return F.flatten(F.array(*[of(kind, pattern) for kind, (pattern, _, _) in enumerate(KINDS.values())]))


def find_secrets(docs: DataFrame, owner: str = "source", repository: str | None = None, copied_from: int = 10) -> DataFrame:
    """Add ``secrets``: kind, start, end, secret, owners, repositories and verdict of each find, by start.

    Places count code points of the whole text, the end excluded. ``owners`` counts the
    distinct values of column ``owner`` over all documents that hold the secret,
    ``repositories`` those of column ``repository``, or the documents themselves where no
    such column is named. The verdict is "copied", as of an example, from ``copied_from``
    repositories on, whatever their owners, and "live" below: a few copies of its
    document do not make a credential harmless.
    Null and empty texts hold none; rows without an owner count as one owner, rows
    without a repository as one each; repeated rows each get the full result. A column
    named secrets is replaced.
    """
    key = ("doc_id", "text_hash")
    place = F.xxhash64("doc_id", "text")
    if repository:
        place = F.when(F.col(repository).isNull(), place).otherwise(F.xxhash64(F.col(repository).cast("string")))
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), place.alias("place"), "text"
    )
    hinted = rows.where(F.col("text").rlike("|".join(f"(?:{pattern})" for pattern, _, _ in KINDS.values())))
    found = hinted.select(*key, "owner", "place", F.posexplode(_candidates(F.col("text"))).alias("nr", "x")).where("x.found IS NOT NULL")
    found = found.select(*key, "owner", "place", "nr", "x.*").distinct()
    so_far = Window.partitionBy(*key, "owner", "place", "kind").orderBy("nr")
    end = F.sum(F.col("gap") + F.length("found")).over(so_far)
    secret, enough = F.col("found"), F.lit(True)
    for kind, (pattern, group, least) in enumerate(KINDS.values()):
        own = F.col("kind") == kind
        if group:
            secret = F.when(own, F.regexp_extract("found", pattern, group)).otherwise(secret)
        enough = F.when(own, F.length("secret") >= least).otherwise(enough)
    placed = found.withColumn("end", end).withColumn("secret", secret).where(enough)
    placed = placed.withColumn("value", F.xxhash64("secret"))
    owners = placed.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("place").alias("repositories"))
    names = F.array(*map(F.lit, KINDS))
    per_document = (
        placed.join(owners, "value")
        .withColumn("verdict", F.when(F.col("repositories") >= copied_from, "copied").otherwise("live"))
        .groupBy(*key)
        .agg(
            F.array_sort(
                F.collect_set(
                    F.struct((F.col("end") - F.length("found")).alias("start"), "kind", "end", "secret", "owners", "repositories", "verdict")
                )
            ).alias("found")
        )
        .select(
            F.col("doc_id").alias("_id"),
            F.col("text_hash").alias("_hash"),
            F.transform(
                "found",
                lambda x: F.struct(
                    F.get(names, x["kind"]).alias("kind"), *[x[name].alias(name) for name in ("start", "end", "secret", "owners", "repositories", "verdict")]
                ),
            ).alias("secrets"),
        )
    )
    none = F.array().cast(per_document.schema["secrets"].dataType)
    result = docs.select(F.struct(*without(docs, "secrets")).alias("row"), F.xxhash64("text").alias("_text_hash"))
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    return result.join(per_document, same, "left").select("row.*", F.coalesce("secrets", none).alias("secrets"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each form it holds, where all of them stand, and which look live."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    found = find_secrets(docs)

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda x: x["kind"].isin(*kinds))

    def joined(secrets: Column | str) -> Column:
        return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    live = F.filter("secrets", lambda x: x["verdict"] == "live")
    return found.select(
        "doc_id",
        *counts,
        F.sha2(joined(of("assign", "access", "hex")), 256).alias("base_sha256"),
        joined("secrets").alias("spans"),
        joined(live).alias("live_spans"),
    )
