"""Rearrange texts so that a model learns to fill in their middle.

A text is cut at two of its word boundaries into prefix, middle and suffix, which
are then told apart by marks and put in another order. A whole batch is cut at
once with pyarrow: its texts are split into lists of units, the lists are
flattened next to the number of the text each unit is from, and the units of each
role are picked, gathered into lists again and joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labrev.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A text as it was; prefix, suffix, middle; suffix, prefix, middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: How many of 100 texts are rearranged, and how many of 100 of these have the suffix first.
REARRANGED, SUFFIX_FIRST = 50, 80

_MARK = "<[PSM]>"
#: A unit ends where a word ends, or with the text. The byte that marks ends never occurs in UTF-8.
_WORD, _END = rb"[^\x20\x09-\x0D]+", b"\xff"
_MADE = "struct<n_units:bigint,prefix_chars:bigint,middle_chars:bigint,infill:string>"


def _cut(texts: pa.Array, one: np.ndarray, other: np.ndarray, form: pa.Array) -> pa.StructArray:
    """Units of each text, and the text rearranged by its form; the draws choose where it is cut."""
    units = pc.split_pattern(pc.replace_substring_regex(texts.cast(pa.binary()), _WORD, rb"\0" + _END), _END)
    unit, owner = pc.list_flatten(units), pc.list_parent_indices(units)
    filled = pc.not_equal(pc.binary_length(unit), 0)
    unit, owner = unit.filter(filled), owner.filter(filled).to_numpy()
    n = np.bincount(owner, minlength=len(texts))
    ordinal = np.arange(len(unit)) - np.repeat(np.cumsum(n) - n, n)
    first, last = np.minimum(one % (n + 1), other % (n + 1)), np.maximum(one % (n + 1), other % (n + 1))
    plain = pc.equal(form, PLAIN)
    role = np.where(plain.to_numpy(zero_copy_only=False)[owner], -1, (ordinal >= first[owner]) + (ordinal >= last[owner]).astype(int))

    def piece(wanted: int) -> pa.Array:
        chosen = role == wanted
        ends = np.concatenate([[0], np.cumsum(np.bincount(owner[chosen], minlength=len(texts)))])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), unit.filter(pa.array(chosen))), b"").cast(pa.string())

    prefix, middle, suffix = map(piece, range(3))
    psm = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, "")
    lengths = [pc.if_else(plain, None, pc.utf8_length(p).cast(pa.int64())) for p in (prefix, middle)]
    infill = pc.if_else(plain, texts, pc.if_else(pc.equal(form, PSM), psm, spm))
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), *lengths, infill], ["n_units", "prefix_chars", "middle_chars", "infill"])


def rearrange(docs: DataFrame, seed: int = 42, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``form``, ``n_units``, ``prefix_chars``, ``middle_chars`` and ``infill``, the text in its new form.

    A unit is a word with the white space before it; white space at the end of a
    text is a unit too. Seed and id alone decide form and cuts, so repeated rows and
    repeated ids are treated alike, and a missing id counts as an empty one. Null texts are
    empty. Empty texts and those that hold a mark stay plain; plain texts have no
    lengths of pieces. Texts may be of any length that a column holds: a long one is
    cut on its own. Columns already named so are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long")
    body = F.coalesce(text, F.lit(""))
    stays = (body == "") | body.rlike(_MARK) | (draw(2) % 100 >= REARRANGED)

    @F.arrow_udf(_MADE)
    def made(texts: pa.Array, one: pa.Array, other: pa.Array, form: pa.Array) -> pa.Array:
        parts = [_cut(texts[a:b], one[a:b].to_numpy(), other[a:b].to_numpy(), form[a:b]) for a, b in slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n_units", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("infill", pa.string())]))

    drawn = docs.withColumn("_digest", digest)
    drawn = drawn.withColumn("form", F.when(stays, PLAIN).when(draw(3) % 100 < SUFFIX_FIRST, SPM).otherwise(PSM))
    cut = drawn.withColumn("_made", made(body, draw(0), draw(1), F.col("form")))
    return cut.withColumns({c: F.col(f"_made.{c}") for c in ("n_units", "prefix_chars", "middle_chars", "infill")}).drop("_digest", "_made")


def restore(infill: Column, form: Column) -> Column:
    """The text as it was before :func:`rearrange`."""
    part = lambda i: F.get(F.split(infill, _MARK), F.lit(i))
    return (
        F.when(form == PSM, F.concat(part(1), part(3), part(2)))
        .when(form == SPM, F.concat(part(2), part(3), part(1)))
        .otherwise(infill)
    )
