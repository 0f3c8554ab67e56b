"""Counts that describe the form of a text, as SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.staging import SPACE


def _windows(words: Column) -> Column:
    """Every 3-word window with its place."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(starts, lambda w, i: F.struct(
        F.concat_ws(" ", w, F.get(words, i + 1), F.get(words, i + 2)).alias("text"), i.alias("at")))


def _repeated(windows: Column) -> Column:
    """Places of the windows whose text occurs twice or more; sorting brings
    equal ones together.  The one-element array names the sorted list, so that
    it is sorted once and not for every element."""
    return F.flatten(F.transform(F.array(F.sort_array(windows)), lambda s: F.transform(
        F.filter(s, lambda w, i: w["text"].eqNullSafe(F.get(s, i - 1)["text"])
                 | w["text"].eqNullSafe(F.get(s, i + 1)["text"])), lambda w: w["at"])))


def text_signals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``, its ID and these counts over the whole text:

    - ``n_words`` and ``word_chars``: words and the code points in them
    - ``n_symbols``: characters of ``#*$%&|<>``
    - ``n_dup_lines``: lines with a word that equal an earlier line
    - ``n_repeat_words``: words inside a 3-word window that the text repeats
    - ``n_lines``, ``n_ended``: lines with a word, and those that close a sentence
    - ``n_capitals``, ``n_marks``: letters A-Z, and ``!`` or ``?``

    NULL and empty texts have zeros.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.col(id_col), text.alias("_text"),
                        F.array_remove(F.split(text, SPACE), "").alias("_words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))

    def hits(pattern: str) -> Column:
        return (F.size(F.split("_text", pattern, -1)) - 1).cast("long")

    repeated = F.transform(_repeated(_windows(F.col("_words"))), lambda at: F.array(at, at + 1, at + 2))
    return split.select(
        id_col,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        hits(r"[#*$%&|<>]").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(F.flatten(repeated))).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.size(F.filter("_lines", lambda line: line.rlike(r"[.!?:;…][^\p{L}\p{N}]{0,8}$"))).cast("long").alias("n_ended"),
        hits("[A-Z]").alias("n_capitals"),
        hits("[!?]").alias("n_marks"),
    )
