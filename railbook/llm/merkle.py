"""Merkle-tree fingerprints of documents, built from Spark's own functions.

A text is cut into sections (up to a blank line), those into paragraphs (up to a line
break) and those into sentences (at most 256 characters). Sentences are hashed, and
every level above is hashed from the hashes below it, up to one root. The fingerprint
lists all levels from the root down, ``root/sections/paragraphs/sentences``: equal
roots mean equal texts, and the entries that differ show where texts differ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEVELS = ("root", "sections", "paragraphs", "sentences")


def _hash(text: Column, digits: int = 12) -> Column:
    return F.substring(F.sha2(text.cast("binary"), 256), 1, digits)


def _branch(children: Column) -> Column:
    return _hash(F.array_join(children, ","))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    tree = F.transform(
        F.split(text, r"(?<=\n\n)(?!\n)"),
        lambda section: F.transform(
            F.regexp_extract_all(section, F.lit(r"[^\n]*\n+|[^\n]+"), F.lit(0)),
            lambda paragraph: F.transform(
                F.regexp_extract_all(paragraph, F.lit(r"[^.!?]{1,256}[.!?]*|[.!?]{1,256}"), F.lit(0)), lambda s: _hash(s, 10)),
        ),
    )
    # Arrays of one element are a way to name a value that several expressions use.
    levels = F.transform(F.array(tree), lambda t: F.struct(
        F.transform(t, lambda s: F.transform(s, _branch)).alias("paragraphs"), F.flatten(F.flatten(t)).alias("sentences")))
    named = F.transform(levels, lambda v: F.struct(
        F.transform(v["paragraphs"], _branch).alias("sections"), F.flatten(v["paragraphs"]).alias("paragraphs"),
        v["sentences"].alias("sentences")))
    return F.transform(named, lambda v: F.concat_ws(
        "/", F.substring(F.sha2(F.array_join(v["sections"], ",").cast("binary"), 256), 1, 32),
        *[F.array_join(v[level], ",") for level in LEVELS[1:]]))[0]


def level(print_: Column, name: str) -> Column:
    """The hashes of one level of a fingerprint, in text order."""
    return F.split(F.split(print_, "/")[LEVELS.index(name)], ",")


def edited(a: Column, b: Column, name: str = "paragraphs") -> Column:
    """Positions, from 0, of the entries of ``a`` at a level that ``b`` doesn't have: where ``a`` was edited."""
    entries = level(a, name)
    return F.filter(F.transform(entries, lambda x, i: F.when(~F.array_contains(level(b, name), x), i)), lambda i: i.isNotNull())


def likeness(a: Column, b: Column) -> Column:
    """Share of the different sentences of the longer text that both have: 1 for equal texts, 0 for nothing in common."""
    def share(x: Column, y: Column) -> Column:
        return F.size(F.array_intersect(x, y)) / F.greatest(F.size(F.array_distinct(x)), F.size(F.array_distinct(y)))

    same_root = F.substring_index(a, "/", 1) == F.substring_index(b, "/", 1)
    return F.when(same_root, F.lit(1.0)).otherwise(share(level(a, "sentences"), level(b, "sentences")))
