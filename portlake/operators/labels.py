"""Code lists from the SAS format text.

The label file is a ``proc format`` program.  Four code lists are ``value``
statements (``value i94cntyl`` ... ``;``); the visa categories live only
inside the comment that starts ``/* I94VISA``.  Each entry line reads
``code = label`` with optional quotes, tabs, padding and a terminator.

The job is expressed on lines as rows: block boundaries are found by pattern,
each line is attached to the block whose range holds its number (a range join
against the handful of boundaries, which is broadcast), and entries are cleaned
with built-in string functions.  A code given twice keeps its later label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Block names as they appear after ``value`` (lower-cased, ``$`` removed) and
# the name given to the visa comment block.
COUNTRY_BLOCK = "i94cntyl"
PORT_BLOCK = "i94prtl"
MODE_BLOCK = "i94model"
STATE_BLOCK = "i94addrl"
VISA_BLOCK = "i94visa"

_VALUE_LINE = r"(?i)^\s*value\s+\$?(\w+)\s*$"
_QUOTED = r"'(?:[^']|'')*'"
_VISA_COMMENT = r"(?i)/\*\s*I94VISA"
_BLANKS = r"^[ \t]+|[ \t]+$"


def _strip_blanks(c: Column) -> Column:
    return F.regexp_replace(c, _BLANKS, "")


def clean_entry_part(c: Column) -> Column:
    """Clean a code or label: blanks, a trailing ';', blanks, one pair of
    enclosing quotes, inner padding; a doubled quote becomes one quote."""
    s = _strip_blanks(c)
    s = F.regexp_replace(s, ";$", "")
    s = _strip_blanks(s)
    quoted = (F.length(s) >= 2) & s.startswith("'") & s.endswith("'")
    s = F.when(quoted, s.substr(F.lit(2), F.length(s) - 2)).otherwise(s)
    s = _strip_blanks(s)
    return F.replace(s, F.lit("''"), F.lit("'"))


def _text(lines: DataFrame) -> DataFrame:
    """Line text without its carriage return."""
    return lines.select("line_no", F.regexp_replace("line", "\r$", "").alias("text"))


def _is_comment(text: Column) -> Column:
    return F.ltrim(text).startswith("/*") | F.ltrim(text).startswith("*")


def block_ranges(lines: DataFrame) -> DataFrame:
    """(block, first_line, last_line) of every code list in the text.

    ``first_line`` is the line after ``value NAME``; ``last_line`` is the first
    later line with a ``;`` outside quotes (the terminator).  The visa block
    runs from the line after ``/* I94VISA`` to the line closing that comment.
    """
    text = _text(lines)
    starts = (text
              .where(F.col("text").rlike(_VALUE_LINE))
              .select(F.lower(F.regexp_extract("text", _VALUE_LINE, 1)).alias("block"),
                      F.col("line_no").alias("start_no")))
    unquoted = F.regexp_replace("text", _QUOTED, "")
    ends = (text.where(unquoted.contains(";") & ~_is_comment(F.col("text")))
            .select(F.col("line_no").alias("end_no")))
    value_blocks = (starts.join(F.broadcast(ends), F.col("end_no") > F.col("start_no"))
                    .groupBy("block", "start_no")
                    .agg(F.min("end_no").alias("last_line"))
                    .select("block", (F.col("start_no") + 1).alias("first_line"), "last_line"))

    visa_starts = (text.where(F.col("text").rlike(_VISA_COMMENT))
                   .select(F.col("line_no").alias("start_no")))
    closers = text.where(F.col("text").contains("*/")).select(F.col("line_no").alias("end_no"))
    visa_blocks = (visa_starts.join(F.broadcast(closers), F.col("end_no") > F.col("start_no"))
                   .groupBy("start_no")
                   .agg(F.min("end_no").alias("last_line"))
                   .select(F.lit(VISA_BLOCK).alias("block"),
                           (F.col("start_no") + 1).alias("first_line"), "last_line"))
    return value_blocks.unionByName(visa_blocks)


def code_entries(lines: DataFrame) -> DataFrame:
    """Every entry line of every code list as (block, line_no, code, label)."""
    text = _text(lines)
    ranges = block_ranges(lines)
    in_block = text.join(
        F.broadcast(ranges),
        (F.col("line_no") >= F.col("first_line")) & (F.col("line_no") <= F.col("last_line")))
    # Inside the visa comment, the closing line keeps only its text before */.
    body = F.when(F.col("block") == VISA_BLOCK,
                  F.substring_index(F.col("text"), "*/", 1)).otherwise(F.col("text"))
    return (in_block
            .select("block", "line_no", body.alias("body"))
            .where(F.col("body").contains("=") & ~_is_comment(F.col("body")))
            .select("block", "line_no",
                    clean_entry_part(F.substring_index("body", "=", 1)).alias("code"),
                    clean_entry_part(F.expr("substr(body, instr(body, '=') + 1)"))
                    .alias("label"))
            .where(F.col("code") != ""))


def label_code_lists(lines: DataFrame) -> DataFrame:
    """All code lists as (block, code, label), one row per block and code;
    a code given twice keeps the label of its later line."""
    return (code_entries(lines).groupBy("block", "code")
            .agg(F.max_by("label", "line_no").alias("label")))


def code_list(lines: DataFrame, block: str, label_name: str, numeric: bool) -> DataFrame:
    """One code list as a dimension (code, label_name); numeric codes become int.

    The later line wins when a code (as text, or as a number for numeric
    lists) is given twice.
    """
    code = F.col("code").try_cast("int") if numeric else F.col("code")
    return (code_entries(lines)
            .where(F.col("block") == block)
            .select(code.alias("code"), "label", "line_no")
            .where(F.col("code").isNotNull())
            .groupBy("code")
            .agg(F.max_by("label", "line_no").alias(label_name)))
