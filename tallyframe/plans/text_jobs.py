"""Word-count jobs over the ``text_lines`` table.

``text_lines`` holds file lines as delivered: a row may carry several lines
(embedded CRLF or LF), and about one row in a hundred is delivered twice.
Count jobs count every delivered row, as a word count over the files would;
jobs that list lines or tokens drop re-deliveries by ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import wordcount as wc
from tallyframe.operators.ordering import number_snapshot, sorted_snapshot, with_positions
from tallyframe.session import checkpointed, fresh_dir
from tallyframe.sources.onefile import write_one_file
from tallyframe.sources.rawtext import file_words
from tallyframe.sources.tables import read_table
from tallyframe.sources.textio import read_key_value_text, write_key_value_text

#: A task sorts or joins the words of about so many bytes of text, or so many counts, at once.
TASK_BYTES = 4 << 20
TASK_COUNTS = 500_000


def _text(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines", spread_by="line_id").select(*cols)


def _distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    # Rows sharing a line_id are identical copies, so distinct rows keep one
    # per id (as a hash aggregate over the columns).
    return read_table(spark, data_dir, "text_lines", spread_by="line_id").distinct()


def _tasks(spark: SparkSession, size: int | None, most: int) -> int:
    """In how many tasks to process ``size`` rows or bytes, so that none gets much more than ``most``."""
    return max(spark.sparkContext.defaultParallelism, -(-(size or 0) // most))


def counts_to_text(counts: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Write ``word<TAB>n`` lines to a new folder; return the counts written.

    The counts are saved once (checkpoint) and both the text sink and the
    caller read that saved copy, so the words are not counted twice and the
    returned rows are exactly the rows written.
    """
    saved = counts.transform(checkpointed)
    write_key_value_text(saved, "word", "n", fresh_dir(spark, label))
    return saved


def word_count_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words split at single spaces, empty tokens dropped; written as text."""
    counts = wc.word_count(_text(spark, data_dir, "value"), "space")
    return counts_to_text(counts, spark, "word_count_space")


def word_count_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words split at ASCII whitespace runs (the empty word included); written as text."""
    counts = wc.word_count(_text(spark, data_dir, "value"), "whitespace")
    return counts_to_text(counts, spark, "word_count_whitespace")


def word_count_whitespace_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace word count summed from the partial counts of each input split; written as text.

    Spark's aggregation counts within each split before the only shuffle.
    """
    counts = wc.word_count(_text(spark, data_dir, "value"), "whitespace")
    return counts_to_text(counts, spark, "word_count_whitespace_combined")


def word_count_space_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens split at every single space, interior empty tokens kept."""
    return wc.word_count(_text(spark, data_dir, "value"), "space_raw")


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-split word counts per input file."""
    return wc.word_count(_text(spark, data_dir, "file_name", "value"), "space",
                         by=["file_name"])


def word_file_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: number of files containing it and total occurrences."""
    return wc.word_file_frequency(_text(spark, data_dir, "file_name", "value"))


def file_distinctive_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each file apart from the other files, ranked."""
    rows = _text(spark, data_dir, "file_name", "value")
    tasks = _tasks(spark, rows.agg(F.sum(F.octet_length("value"))).first()[0], TASK_BYTES)
    words = wc.tokens(rows, "space", keep=["file_name"]).repartition(tasks, "file_name", "word")
    # Saved once for the number of files, the files of each word and the scores.
    counts = wc.count_by(words, ["file_name", "word"]).transform(checkpointed)
    return wc.distinctive_words(counts.repartition(_tasks(spark, counts.count(), TASK_COUNTS), "word"), k)


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent space-split words, ranked."""
    return wc.top_words(wc.word_count(_text(spark, data_dir, "value"), "space"), k)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct space-split words."""
    words = wc.tokens(_text(spark, data_dir, "value"), "space")
    return wc.distinct_word_estimate(words)


def approx_frequent_words(spark: SparkSession, data_dir: str,
                          min_share: float = 0.001) -> DataFrame:
    """Words making up at least ``min_share`` of all space-split tokens."""
    words = wc.tokens(_text(spark, data_dir, "value"), "space")
    return wc.frequent_words(words, min_share)


def text_lines_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file line of each distinct delivered value."""
    rows = _distinct_rows(spark, data_dir)
    return wc.split_lines(rows, keep=["line_id", "file_name", "line_no"])


def line_tokens_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whitespace token of every distinct line with its positions."""
    from tallyframe.functions.text import whitespace_tokens

    lines = wc.split_lines(_distinct_rows(spark, data_dir).select("line_id", "value"),
                           keep=["line_id"])
    toks = lines.select("line_id", "sub_no",
                        F.posexplode(whitespace_tokens(F.col("line"))).alias("_pos", "token"))
    return toks.select("line_id", "sub_no", (F.col("_pos") + 1).cast("int").alias("token_no"),
                       "token")


def _counts_snapshot(counts: DataFrame) -> DataFrame:
    """``word<TAB>n`` lines in the order of the words' bytes."""
    return sorted_snapshot(counts.select("word", F.concat_ws("\t", "word", F.col("n").cast("string")).alias("line")), ["word"])


def word_count_text_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-split counts written as one byte-ordered text file; returns ``(position, line)`` of its lines."""
    snapshot = _counts_snapshot(wc.word_count(_text(spark, data_dir, "value"), "space"))
    write_one_file(snapshot, "line", fresh_dir(spark, "word_count_text_output"))
    return number_snapshot(snapshot).select("position", "line")


def word_count_space_raw_text_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of tokens between single spaces, written as one byte-ordered text file and read back from it."""
    out = fresh_dir(spark, "word_count_space_raw_text_output")
    write_one_file(_counts_snapshot(wc.word_count(_text(spark, data_dir, "value"), "space_raw")), "line", out)
    counts = read_key_value_text(spark, out).withColumn("line", F.concat_ws("\t", "word", F.col("n").cast("string")))
    return with_positions(counts, ["word"]).select("position", "line", "word", "n")


def word_location_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file and line where each word occurs, also written as one sorted file."""
    rows = _text(spark, data_dir, "file_name", "line_no", "value")
    tasks = _tasks(spark, rows.agg(F.sum(F.octet_length("value"))).first()[0], TASK_BYTES)
    # Dealt first: few entries repeat within a task's part of the table, which can be large.
    entries = (wc.tokens(rows, "space", keep=["file_name", "line_no"])
               .repartition(tasks, "word", "file_name", "line_no").distinct())
    lines = entries.withColumn("line", F.concat_ws("\t", "word", "file_name", F.col("line_no").cast("string")))
    snapshot = sorted_snapshot(lines, ["word", "file_name", "line_no"], partitions=tasks)
    write_one_file(snapshot, "line", fresh_dir(spark, "word_location_index"))
    return number_snapshot(snapshot).select("position", "word", "file_name", "line_no")


def count_words_in_stored_files(spark: SparkSession, folders: list[str], output_path: str,
                                quarantine_path: str) -> DataFrame:
    """Space-split counts of all plain and gzip files below ``folders``, written as ``word<TAB>n`` lines.

    Names of damaged compressed files go to ``quarantine_path``.  Both output
    folders must not exist.  See :mod:`tallyframe.sources.rawtext`.
    """
    words = file_words(spark, folders).transform(checkpointed)
    words.where("damaged IS NOT NULL").select("damaged").write.mode("errorifexists").text(quarantine_path)
    counts = wc.merge_counts(words.where("damaged IS NULL")).transform(checkpointed)
    write_key_value_text(counts, "word", "n", output_path)
    return counts


# Reference SQL (DuckDB dialect) stating each job's result directly from the
# line and token rules, over a view named text_lines.

_LINES_SQL = r"""
  SELECT line_id, file_name, line_no,
         string_split_regex(regexp_replace(value, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r') AS lines
  FROM text_lines WHERE value IS NOT NULL"""

WORD_COUNT_SPACE_SQL = r"""
WITH l AS (SELECT unnest(lines) AS line FROM (""" + _LINES_SQL + r"""))
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM l)
WHERE word <> ''
GROUP BY word"""

WORD_COUNT_WHITESPACE_SQL = r"""
WITH l AS (SELECT unnest(lines) AS line FROM (""" + _LINES_SQL + r"""))
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(CASE WHEN regexp_matches(line, '^[ \t\x0B\f]+$') THEN []::VARCHAR[]
                    ELSE string_split_regex(regexp_replace(line, '[ \t\x0B\f]+$', ''), '[ \t\x0B\f]+')
                    END) AS word FROM l)
GROUP BY word"""

WORD_COUNT_SPACE_RAW_SQL = r"""
WITH l AS (SELECT unnest(lines) AS line FROM (""" + _LINES_SQL + r"""))
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(CASE WHEN regexp_matches(line, '^ +$') THEN []::VARCHAR[]
                    ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS word FROM l)
GROUP BY word"""

WORD_COUNT_PER_FILE_SQL = r"""
WITH l AS (SELECT file_name, unnest(lines) AS line FROM (""" + _LINES_SQL + r"""))
SELECT file_name, word, count(*)::BIGINT AS n
FROM (SELECT file_name, unnest(string_split(line, ' ')) AS word FROM l)
WHERE word <> ''
GROUP BY file_name, word"""

WORD_FILE_FREQUENCY_SQL = r"""
WITH l AS (SELECT file_name, unnest(lines) AS line FROM (""" + _LINES_SQL + r"""))
SELECT word, count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS n
FROM (SELECT file_name, unnest(string_split(line, ' ')) AS word FROM l)
WHERE word <> ''
GROUP BY word"""

FILE_DISTINCTIVE_WORDS_SQL = r"""
WITH c AS (""" + WORD_COUNT_PER_FILE_SQL + r"""),
f AS (SELECT count(DISTINCT file_name) AS files FROM c),
d AS (SELECT word, count(*) AS d FROM c GROUP BY word),
s AS (SELECT file_name, word, n, round(n * ln((SELECT files FROM f) / d), 6) AS score
      FROM c JOIN d USING (word) WHERE d < (SELECT files FROM f))
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word))::INTEGER AS rank, word, n, score
FROM s QUALIFY rank <= 10"""

TOP_WORDS_SQL = r"""
WITH c AS (""" + WORD_COUNT_SPACE_SQL + r""")
SELECT (row_number() OVER (ORDER BY n DESC, word ASC))::INTEGER AS rank, word, n
FROM c ORDER BY n DESC, word ASC LIMIT 100"""

WORD_COUNT_TEXT_OUTPUT_SQL = r"""
WITH c AS (""" + WORD_COUNT_SPACE_SQL + r""")
SELECT (row_number() OVER (ORDER BY word))::BIGINT AS position, word || chr(9) || n::VARCHAR AS line
FROM c"""

WORD_COUNT_SPACE_RAW_TEXT_OUTPUT_SQL = r"""
WITH c AS (""" + WORD_COUNT_SPACE_RAW_SQL + r""")
SELECT (row_number() OVER (ORDER BY word))::BIGINT AS position, word || chr(9) || n::VARCHAR AS line, word, n
FROM c"""

WORD_LOCATION_INDEX_SQL = r"""
WITH l AS (SELECT file_name, line_no, unnest(lines) AS line FROM (""" + _LINES_SQL + r""")),
e AS (SELECT DISTINCT word, file_name, line_no
      FROM (SELECT file_name, line_no, unnest(string_split(line, ' ')) AS word FROM l) WHERE word <> '')
SELECT (row_number() OVER (ORDER BY word, file_name, line_no))::BIGINT AS position, word, file_name, line_no
FROM e"""

TEXT_LINES_SPLIT_SQL = r"""
WITH d AS (SELECT DISTINCT line_id, file_name, line_no, value FROM text_lines),
     s AS (SELECT line_id, file_name, line_no,
                  string_split_regex(regexp_replace(value, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r') AS lines
           FROM d WHERE value IS NOT NULL)
SELECT line_id, file_name, line_no, generate_subscripts(lines, 1)::INTEGER AS sub_no,
       unnest(lines) AS line
FROM s"""

LINE_TOKENS_WHITESPACE_SQL = r"""
WITH l AS (SELECT line_id, sub_no, line FROM (""" + TEXT_LINES_SPLIT_SQL + r""")),
     t AS (SELECT line_id, sub_no,
                  CASE WHEN regexp_matches(line, '^[ \t\x0B\f]+$') THEN []::VARCHAR[]
                  ELSE string_split_regex(regexp_replace(line, '[ \t\x0B\f]+$', ''), '[ \t\x0B\f]+')
                  END AS toks FROM l)
SELECT line_id, sub_no, generate_subscripts(toks, 1)::INTEGER AS token_no, unnest(toks) AS token
FROM t"""


def count_words_in_files(spark: SparkSession, input_path: str, output_path: str,
                         mode: str = "space") -> DataFrame:
    """Word count from text files to a new folder of ``word<TAB>n`` lines.

    ``input_path`` is a file, folder or glob of text files; ``mode`` is
    ``space``, ``whitespace`` or ``space_raw``.  An existing output folder is
    refused.  Returns the counts that were written.
    """
    from tallyframe.sources.tables import read_text_lines

    counts = wc.word_count(read_text_lines(spark, input_path), mode).transform(checkpointed)
    write_key_value_text(counts, "word", "n", output_path)
    return counts
