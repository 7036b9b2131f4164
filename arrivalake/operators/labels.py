"""Code and label pairs from the code-label description text (SAS ``value`` blocks).

The text is one row per line (``line_no``, ``text``). Comments (``/* ... */``, possibly over
several lines) are ignored; ``value <name>`` opens a block; ``<code> = '<label>'`` lines are
entries; a line with ``;`` closes the block after its own entry.

The label text is a fixed code list of a few hundred lines, so the line-order scan uses a
window over the whole text; it does not grow with the arrival data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUOTED = r"'(?:[^']|'')*'"
ENTRY = r"^\s*(?:'((?:[^']|'')*)'|([^\s=';]+))\s*=\s*'((?:[^']|'')*)'"
VALUE = r"^\s*value\s+\$?([^\s;]+)"


def _uncommented(lines: DataFrame) -> DataFrame:
    """Text of each line with comments removed, including comments spanning lines."""
    def outside(text):
        """What is left of text that begins outside a comment, and whether it ends inside one."""
        left = F.regexp_replace(text, r"/\*.*?\*/", "")
        return F.regexp_replace(left, r"/\*.*$", ""), left.contains("/*")

    text = F.col("text")
    closes = text.contains("*/")
    live, opens = outside(text)
    after, reopens = outside(F.regexp_extract(text, r"^.*?\*/(.*)$", 1))
    ends_inside = F.when(opens | (closes & reopens), True).when(closes, False)  # null: the line changes nothing
    before = Window.orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    df = lines.withColumn("_inside", F.coalesce(F.last(ends_inside, ignorenulls=True).over(before), F.lit(False)))
    return df.select("line_no", F.when(~F.col("_inside"), live).when(closes, after).otherwise(F.lit("")).alias("t"))


def extract_code_labels(lines: DataFrame) -> DataFrame:
    """One row per entry line: (format, code, label, line_no)."""
    df = _uncommented(lines)
    value_name = F.nullif(F.regexp_extract("t", VALUE, 1), F.lit(""))
    closes = F.regexp_replace("t", QUOTED, "").contains(";")
    df = df.withColumn("_format", value_name).withColumn("_closes", closes)
    upto = Window.orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    df = (df.withColumn("_open_no", F.max(F.when(F.col("_format").isNotNull(), F.col("line_no"))).over(upto))
          .withColumn("_close_no", F.max(F.when(F.col("_closes"), F.col("line_no"))).over(before)))
    df = df.withColumn("format", F.last("_format", ignorenulls=True).over(upto))
    in_block = F.col("_open_no").isNotNull() & (
        F.col("_close_no").isNull() | (F.col("_close_no") < F.col("_open_no")))
    quoted_code = F.regexp_extract("t", ENTRY, 1)
    bare_code = F.regexp_extract("t", ENTRY, 2)
    label = F.regexp_replace(F.regexp_extract("t", ENTRY, 3), "''", "'")
    is_entry = F.col("t").rlike(ENTRY) & F.col("_format").isNull()
    return (df.where(in_block & is_entry)
            .select("format",
                    F.when(bare_code != "", bare_code).otherwise(F.regexp_replace(quoted_code, "''", "'")).alias("code"),
                    F.regexp_replace(label, r"^[ \t]+|[ \t]+$", "").alias("label"),
                    "line_no"))


def port_labels(labels: DataFrame, block: str = "i94prtl") -> DataFrame:
    """One label per port code: the entry with the largest line number."""
    ports = labels.where(F.col("format") == block)
    return (ports.groupBy("code")
            .agg(F.max_by("label", "line_no").alias("label"))
            .select(F.col("code").alias("port"), "label"))


def port_state(label_col: str = "label"):
    """State of a 'CITY, ST' label: text after the last comma, trimmed; null without a comma."""
    lab = F.col(label_col)
    return F.when(lab.contains(","), F.regexp_replace(F.substring_index(lab, ",", -1), r"^\s+|\s+$", ""))
