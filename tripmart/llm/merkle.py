"""Document fingerprints as Merkle trees over sections and paragraphs.

A paragraph is a line, a section is a run of paragraphs between blank lines.
Each paragraph is hashed, a section hashes its paragraphs' hashes, and the root
hashes the sections'.  Equal roots mean equal texts; where roots differ, only
branches with differing hashes need to be looked at to find the edits.

Below the paragraphs, runs of a few words are hashed as leaves.  They are part
of the fingerprint, so the likeness of two documents can be told from their
fingerprints alone.  Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word, or white space that ends a leaf because it is more than blanks.
WORD_OR_BREAK = r"[^\s]+|[^\S \t]+"
#: One word in this many, told by its hash, is the last of its leaf.
LEAF_WORDS = 3
LEAF_BITS = 24
#: Documents that are put in order together, unless that makes more than MAX_RANGES ranges.
RANGE_ROWS = 2_000
MAX_RANGES = 20_000


def _short_hash(value: Column) -> Column:
    return F.substring(F.sha2(value, 256), 1, 32)


def sections(text: Column) -> Column:
    """The tree's branches: ``array<struct<hash, paragraphs: array<string>>>``, one for each section."""
    def branch(section: Column) -> Column:
        return F.transform(F.split(section, "\n", -1), _short_hash)

    return F.transform(F.transform(F.split(text, r"\n[ \t]*\n", -1), branch), lambda p: F.struct(
        _short_hash(F.array_join(p, "")).alias("hash"), p.alias("paragraphs")))


def root(text: Column) -> Column:
    """Root hash of a text's tree, as 32 hexadecimal digits.

    Blank separator lines may hold blanks, so the text's own length and checksum
    are hashed with the sections.
    """
    hashes = F.transform(sections(text), lambda s: s["hash"])
    return _short_hash(F.concat_ws(".", F.length(text), F.xxhash64(text), F.array_join(hashes, "")))


def leaves(text: Column) -> Column:
    """Distinct leaf hashes (``array<int>``) in order of first appearance.

    The words themselves decide where a leaf ends, so an added or missing word
    changes only the leaf it is in.  Leaves never cross a line break.
    """
    def spaced(word: Column) -> Column:
        last = F.pmod(F.xxhash64(word), F.lit(LEAF_WORDS)) == 0
        return F.when(word.rlike(r"^\s"), F.lit("\n")).otherwise(F.concat(word, F.when(last, "\n").otherwise(" ")))

    lines = F.array_join(F.transform(F.regexp_extract_all(text, F.lit(WORD_OR_BREAK), F.lit(0)), spaced), "")
    hashed = F.transform(F.transform(F.regexp_extract_all(lines, F.lit(r"[^\n]+"), F.lit(0)), lambda leaf: F.rtrim(leaf)),
                         lambda leaf: F.xxhash64(leaf).bitwiseAND(F.lit((1 << LEAF_BITS) - 1)).cast("int"))
    return F.array_distinct(hashed)


def likeness(one: Column, other: Column) -> Column:
    """Share of the larger leaf set that both have (0 to 1); 1 for two texts without words."""
    larger = F.greatest(F.size(one), F.size(other))
    return F.when(larger == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(one, other)) / larger)


def written(root_hash: Column, leaf_hashes: Column) -> Column:
    """A fingerprint as text: the root, a colon, and six digits for each leaf."""
    digits = F.transform(leaf_hashes, lambda x: F.substring(F.hex(x + F.lit(1 << LEAF_BITS)), 2, 6))
    return F.lower(F.concat(root_hash, F.lit(":"), F.array_join(digits, "")))


def edited_paragraphs(docs: DataFrame, id_col: str, old: str, new: str) -> DataFrame:
    """The paragraphs that only one of two versions of a document has, found down their trees.

    Returns ``id``, ``version`` (``old`` or ``new``), ``section`` and
    ``paragraph``, both counted from 0.  Documents with equal roots are passed
    over, then sections that both versions have, wherever they stand; only the
    paragraphs of the others are compared.  The n-th copy of a branch is matched
    with the n-th copy in the other version, so added repeats are found too.
    NULL is an empty text.  Documents without an id, or with the same one, are
    compared as one.
    """
    before, after = (F.coalesce(F.col(c), F.lit("")) for c in (old, new))
    changed = docs.where(root(before) != root(after)).select(F.col(id_col).alias("id"), F.explode(F.array(
        F.struct(F.lit("old").alias("version"), sections(before).alias("tree")),
        F.struct(F.lit("new").alias("version"), sections(after).alias("tree")))).alias("side"))
    branches = changed.select("id", "side.version", F.posexplode("side.tree").alias("section", "branch"))
    branches = _in_one_version(branches.select("id", "version", "section", "branch.*"), ["section"])
    paragraphs = branches.select("id", "version", "section", F.posexplode("paragraphs").alias("paragraph", "hash"))
    return _in_one_version(paragraphs, ["section", "paragraph"]).drop("hash")


def _in_one_version(branches: DataFrame, place: list[str]) -> DataFrame:
    """The branches whose hash has no partner in the other version of the document."""
    copies = Window.partitionBy("id", "version", "hash").orderBy(*place)
    partners = Window.partitionBy("id", "hash", "copy")
    return (branches.withColumn("copy", F.row_number().over(copies))
            .withColumn("versions", F.size(F.collect_set("version").over(partners)))
            .where("versions = 1").drop("copy", "versions"))


def with_next_document(docs: DataFrame, id_col: str, carried: list[str]) -> DataFrame:
    """``docs`` with a ``next_<name>`` column for each carried one, from the next row by descending id.

    The last row is followed by the first; rows without an id come last, equal
    ids are ordered by the first carried column.  Rows are dealt into ranges of
    ids and ordered within them; the first row of each range is also lent to the
    range before it, so no range needs to see another.
    """
    hashed = docs.withColumns({"_id": F.col(id_col).cast("bigint"), "_tie": F.xxhash64(carried[0])})
    ids = hashed.select("_id", "_tie")
    ranges = min(MAX_RANGES, ids.count() // RANGE_ROWS + 1)
    steps = [i / ranges for i in range(1, ranges)]
    bounds = ids.agg(F.percentile_approx("_id", steps, 100 * ranges)).first()[0] if steps else []
    bounds = sorted(set(bounds or []), reverse=True)
    ranged = hashed.withColumn("_range", _range_of(F.col("_id"), bounds))
    first = F.min(F.struct((-F.col("_id")).isNull().alias("unnamed"), (-F.col("_id")).alias("id"), F.col("_tie")))
    heads = sorted(ranged.select("_id", "_tie", "_range").groupBy("_range").agg(first.alias("head")).collect())
    lent = [(None if h.id is None else -h.id, h["_tie"], heads[i - 1]["_range"])
            for i, (_, h) in enumerate(heads)]
    guests = docs.sparkSession.createDataFrame(lent, "_head bigint, _head_tie bigint, _lent_to int")
    is_head = F.col("_id").eqNullSafe(F.col("_head")) & (F.col("_tie") == F.col("_head_tie"))
    lenders = (hashed.join(F.broadcast(guests), is_head).dropDuplicates(["_lent_to"])
               .select(*hashed.columns, F.col("_lent_to").alias("_range"), F.lit(True).alias("_guest")))
    order = Window.partitionBy("_range").orderBy("_guest", F.col("_id").desc_nulls_last(), "_tie")
    both = ranged.withColumn("_guest", F.lit(False)).unionByName(lenders)
    following = both.withColumns({f"next_{c}": F.lead(c).over(order) for c in carried})
    return following.where(~F.col("_guest")).drop("_id", "_tie", "_range", "_guest")


def _range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the descending ``bounds`` are larger than ``value`` (all for NULL), by binary search."""
    if not bounds:
        return F.lit(0)
    table = F.lit(bounds).cast("array<bigint>")

    def halve(span: Column, _: Column) -> Column:
        middle = F.floor((span["lo"] + span["hi"]) / 2).cast("int")
        larger = F.coalesce(F.try_element_at(table, middle + 1) > value, F.lit(False))
        return F.when(span["lo"] >= span["hi"], span).otherwise(F.struct(
            F.when(larger, middle + 1).otherwise(span["lo"]).alias("lo"),
            F.when(larger, span["hi"]).otherwise(middle).alias("hi")))

    whole = F.struct(F.lit(0).alias("lo"), F.lit(len(bounds)).alias("hi"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(len(bounds).bit_length() + 1)), whole, halve)["lo"]
    return F.when(value.isNull(), F.lit(len(bounds))).otherwise(found)
