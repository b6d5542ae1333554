"""Phrase search and spelling help over song lyrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.search import search_terms
from strata.sources.tables import spread, written

# Deletions are made in so many first characters: two terms within MOST_EDITS of each other always
# share a form, and a long term has no more forms than a short one.
PREFIX, MOST_EDITS = 8, 2
# Runs of up to so many terms are indexed.
LONGEST_RUN = 4


def _runs(terms: str, length: int) -> Column:
    """Every ``length`` terms side by side, joined by spaces."""
    starts = F.when(F.size(terms) >= length, F.sequence(F.lit(1), F.size(terms) - (length - 1)))
    return F.transform(starts, lambda i: F.array_join(F.slice(terms, i, length), " "))


def phrase_occurrences(songs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrase, song_id, occurrences`` for every song in which the terms of a phrase stand side by side.

    ``phrases`` has one array column ``terms``; ``phrase`` is those terms joined by spaces.  Equal
    phrases count as one, empty ones never occur, and overlapping places all count.

    Songs are indexed by runs of up to ``LONGEST_RUN`` terms, of the lengths that any phrase asks
    for.  That answers all phrases up to that length.  A longer one is looked up by its rarest run,
    and only songs with that run are read for the whole phrase.
    """
    terms = written(search_terms(spread(songs.select("song_id", "lyrics"))), "phrase_terms")
    wanted = phrases.where("size(terms) > 0").select(F.array_join("terms", " ").alias("phrase"), "terms").distinct()
    lengths = range(1, LONGEST_RUN + 1)
    own = F.least(F.size("terms"), F.lit(LONGEST_RUN))
    keys = written(wanted.select("phrase", F.size("terms").alias("length"), own.alias("run"), F.explode(F.array_distinct(
        F.coalesce(*(F.when(own == n, _runs("terms", n)) for n in lengths)))).alias("key")), "phrase_keys")
    asked = sorted(r.run for r in keys.select("run").distinct().collect())
    runs = F.concat(*(F.coalesce(_runs("terms", n), F.array().cast("array<string>")) for n in asked)) if asked else F.array().cast("array<string>")
    index = terms.select("song_id", F.explode(runs).alias("key")) \
        .join(keys.select("key").distinct(), "key", "left_semi").groupBy("key", "song_id").agg(F.count(F.lit(1)).alias("occurrences"))
    index = written(index, "phrase_index")
    found = keys.where(F.col("length") <= LONGEST_RUN).join(index, "key")
    frequency = index.groupBy("key").agg(F.count(F.lit(1)).alias("df"))
    # A run that no song has counts 0, comes first and then joins nothing.
    rarest = keys.where(F.col("length") > LONGEST_RUN).join(frequency, "key", "left").groupBy("phrase").agg(
        F.min(F.struct(F.coalesce("df", F.lit(0)).alias("df"), "key"))["key"].alias("key"))
    lines = terms.select("song_id", F.concat(F.lit(" "), F.array_join("terms", " "), F.lit(" ")).alias("line"))
    # A look ahead takes no characters, so matches may overlap.
    quoted = F.concat(F.lit("(?= \\Q"), F.replace("phrase", F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E )"))
    longer = rarest.join(index, "key").select("phrase", "song_id").join(lines, "song_id") \
        .select("phrase", "song_id", F.regexp_count("line", quoted).cast("long").alias("occurrences")).where("occurrences > 0")
    return found.select("phrase", "song_id", "occurrences").unionByName(longer)


def _deleted_forms(term: str) -> Column:
    """The first ``PREFIX`` characters of a term with up to ``MOST_EDITS`` of them left out."""
    forms = F.array(F.substring(term, 1, PREFIX))
    for _ in range(MOST_EDITS):
        shorter = F.transform(forms, lambda f: F.transform(
            F.sequence(F.lit(1), F.length(f)), lambda i: F.concat(F.substring(f, F.lit(1), i - 1), F.substring(f, i + 1, F.length(f)))))
        forms = F.array_distinct(F.concat(forms, F.flatten(shorter)))
    return forms


def corrected_terms(vocabulary: DataFrame, typed: DataFrame) -> DataFrame:
    """``typed, suggestion, distance, n_songs``: the indexed term nearest to each typed one.

    ``vocabulary`` has ``token, df`` (songs that hold it), ``typed`` one column of that name.  The
    distance counts characters to insert, delete or replace.  Of equally near terms the one in
    most songs wins, then the first by code point.  Typed terms with nothing within
    ``MOST_EDITS`` have no row.

    Terms meet through what is left of both after leaving out up to two characters, so no typed
    term is compared with the whole vocabulary.
    """
    known = vocabulary.select(F.col("token").alias("suggestion"), F.col("df").alias("n_songs"), F.explode(_deleted_forms("token")).alias("form"))
    asked = typed.select("typed").distinct().select("typed", F.explode(_deleted_forms("typed")).alias("form"))
    near = asked.join(known, "form").where(F.abs(F.length("typed") - F.length("suggestion")) <= MOST_EDITS) \
        .withColumn("distance", F.levenshtein("typed", "suggestion", MOST_EDITS)).where("distance >= 0")
    best = near.groupBy("typed").agg(F.min(F.struct("distance", (-F.col("n_songs")).alias("rank"), "suggestion")).alias("best"))
    return best.select("typed", "best.suggestion", "best.distance", (-F.col("best.rank")).alias("n_songs"))
