"""Corpus-wide removal of exact and near-duplicate lines.

Candidate pairs come from MinHash LSH buckets, are verified by exact Jaccard similarity and are
clustered with union-find. Only DataFrame functions are used, unless the caller passes an
``ArrayMinHash``. Lines are identified by 64-bit hashes, and a line's text is shuffled only if it
has an exact duplicate or a candidate match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.components import replace_with_roots, union_find
from martkit.llm.minhash import MinHash
from martkit.llm.staging import INCOMPRESSIBLE, store
from martkit.operators.joins import prefilter_by_hash
from martkit.session import setting
from martkit.sources.scratch import release_materialized

_OUTLIERS_PER_SALT = 64


def drop_repeated_lines(
    docs: DataFrame, minhash: MinHash = MinHash(), removed: str = "lines_removed"
) -> DataFrame:
    """Deduplicate lines in ``text`` and add the number dropped as the column named by ``removed``.

    One line is kept per connected component of similar lines: the first occurrence in the document
    with the lowest ``doc_id``. Text is split on line feeds, and surrounding spaces are trimmed
    before comparison. Lines containing only spaces, tabs and carriage returns are always kept.

    All rows and other columns are preserved, even if every line is dropped; null text stays null.
    Null IDs sort last, and texts with the same ID are ordered by hash. Rows with the same ID and
    text count as one document and get the same result. Empty input produces empty output.
    """
    lines = _explode_lines(docs)
    signatures = _materialize_signatures(lines, minhash)
    members = _get_bucket_members(signatures)
    candidate_ids = members.select("line_id").union(
        signatures.where("copies > 1").select("line_id")
    )
    occurrences = store(prefilter_by_hash(lines, candidate_ids, "line_id"))
    release_materialized(signatures)

    distinct_lines = occurrences.groupBy("line_id").agg(
        F.min(F.struct("place", "line")).alias("first")
    )
    distinct_lines = store(distinct_lines.select("line_id", "first.*"))
    roots = _cluster_similar_lines(members, distinct_lines.drop("place"), minhash)
    clustered = replace_with_roots(
        distinct_lines.selectExpr("line_id AS root", "place"), "root", roots
    )
    canonical = (
        clustered.groupBy("root").agg(F.min("place").alias("place")).select("place.*")
    )
    duplicates = occurrences.select("place.*").join(
        canonical, ["document", "number"], "left_anti"
    )
    duplicates = store(
        duplicates.groupBy("document").agg(F.collect_set("number").alias("gone"))
    )
    release_materialized(members, occurrences, distinct_lines, roots)

    rows = docs.select(F.struct("*").alias("row"), _document_hash().alias("document"))
    rows = rows.join(duplicates, "document", "left")
    row = F.col("row").withField(
        "text", _remove_lines(F.col("row.text"), F.col("gone"))
    )
    row = row.withField(removed, F.zeroifnull(F.array_size("gone")).cast("long"))
    return rows.select(F.inline(F.array(row)))


def _document_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its ``line_id`` and corpus position (``place``)."""
    texts = docs.select("doc_id", _document_hash().alias("document"), "text")
    exploded = texts.selectExpr(
        "* EXCEPT (text)", r"posexplode(split(text, '\n')) AS (number, line)"
    )
    lines = exploded.where(r"trim(LEADING ' \t\r' FROM line) != ''").selectExpr(
        "struct(doc_id IS NULL AS is_last, doc_id, document, number) AS place",
        "trim(line) AS line",
    )
    return lines.withColumn("line_id", F.xxhash64("line"))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    filtered_text = F.transform(F.array(F.split(text, "\n")), join_retained_lines)[0]
    return F.when(line_numbers.isNull(), text).otherwise(filtered_text)


def _materialize_signatures(lines: DataFrame, minhash: MinHash) -> DataFrame:
    """Materialise ``line_id``, ``copies`` and one column per band (cheaper to store than an array)."""
    band_exprs = [f"buckets[{band}] AS band_{band}" for band in range(minhash.bands)]
    signatures = minhash.signatures(lines).selectExpr("line_id", "copies", *band_exprs)
    # Whole-stage codegen would fuse the bands into a method too large for the JVM to JIT-compile.
    with setting(lines.sparkSession, "spark.sql.codegen.hugeMethodLimit", "8000"):
        return store(signatures, **INCOMPRESSIBLE)


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of each multi-line ``bucket``, with its size (``lines``) and ``pivot``.

    The pivot is the most frequent line, since the others are most likely to be variants of it.
    """
    bands = F.array(signatures.drop("line_id", "copies").columns)
    entries = signatures.select("line_id", "copies", F.explode(bands).alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().where("count > 1")
    entries = store(prefilter_by_hash(entries, shared_buckets, "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("lines"),
        F.expr("max(struct(copies, line_id)).line_id AS pivot"),
    )
    buckets = store(buckets.where("lines > 1"))
    members = store(entries.drop("copies").join(buckets, "bucket"))
    release_materialized(entries, buckets)
    return members


def _cluster_similar_lines(
    members: DataFrame, lines: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find connected components of similar lines without enumerating all pairs in each bucket.

    Each line is first compared with its buckets' pivots, which resolves nearly all matches. Only
    pairs still in different components are compared next. The result is the same as for an
    all-pairs comparison within each bucket.
    """
    pivot_pairs = members.selectExpr("line_id AS a", "pivot AS b").where("a != b")
    roots = union_find(_verify_candidate_pairs(pivot_pairs, lines, minhash))
    non_pivots = members.where("lines > 2 AND line_id != pivot")
    non_pivots = replace_with_roots(
        non_pivots.selectExpr("bucket", "line_id", "line_id AS root"), "root", roots
    )
    cross_edges = _verify_candidate_pairs(
        _find_unresolved_pairs(non_pivots, lines, minhash), lines, minhash
    )
    merged_roots = union_find(
        replace_with_roots(replace_with_roots(cross_edges, "a", roots), "b", roots)
    )
    return replace_with_roots(roots, "root", merged_roots).union(
        merged_roots.join(roots, "node", "left_anti")
    )


def _find_unresolved_pairs(
    members: DataFrame, lines: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return candidate pairs that share a bucket but belong to different components.

    Each pair includes an outlier: a line outside the bucket's largest component. The self-join is
    salted by distributing the outliers across salts and replicating the whole bucket to each salt.
    """
    component_sizes = members.groupBy("bucket", "root").count().groupBy("bucket")
    bucket_stats = component_sizes.agg(
        F.expr("max(struct(count, root)).root AS largest"),
        F.expr(f"ceil((sum(count) - max(count)) / {_OUTLIERS_PER_SALT}) AS salts"),
    )
    members = store(members.join(store(bucket_stats.where("salts > 0")), "bucket"))
    parities = store(minhash.parities(lines.join(members, "line_id", "left_semi")))
    members = members.join(parities, "line_id")
    outliers = members.where("root != largest").selectExpr(
        "*", "pmod(line_id, salts) AS salt"
    )
    replicated = members.selectExpr("*", "explode(sequence(0, salts - 1)) AS salt")
    pairs = outliers.alias("a").join(replicated.alias("b"), ["bucket", "salt"])
    pairs = pairs.where("b.root = b.largest OR a.root < b.root")
    pairs = pairs.where(minhash.may_be_similar("a", "b"))
    return pairs.selectExpr("a.line_id AS a", "b.line_id AS b")


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, minhash: MinHash
) -> DataFrame:
    pairs = pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    for side in "ab":
        pairs = pairs.join(
            lines.selectExpr(f"line_id AS {side}", f"line AS line_{side}"), side
        )
    return minhash.similar(pairs, "line_a", "line_b").select("a", "b")
