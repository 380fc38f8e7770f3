"""Parsing of SAS value-label lines such as `   101 =  'NAME'` and `\t'ABC'\t=\t'TOWN, ST  '`.

Each line is split at its first `=`.  The code loses surrounding white space and
single quotes.  The label is trimmed; when it opens with a quote, it is the
text between that quote and the last quote on the line, with doubled quotes
made single and the result trimmed again.  This keeps labels that contain `=`
and drops trailing ` ;` terminators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from portolan.functions.util import as_column


def strip_whitespace(c: Column | str) -> Column:
    """Trim all leading and trailing white space, tabs and carriage returns included."""
    return F.regexp_replace(as_column(c), r"^\s+|\s+$", "")


def label_code(line: Column | str, strip_quotes: bool = True) -> Column:
    """The code of a label line: text before the first `=`, without surrounding white
    space and, unless `strip_quotes` is false, without its single quotes."""
    before = F.substring_index(as_column(line), "=", 1)
    pattern = r"^[\s']+|[\s']+$" if strip_quotes else r"^\s+|\s+$"
    return F.regexp_replace(before, pattern, "")


def label_text(line: Column | str, clean: bool = True) -> Column:
    """The label of a label line (see the module notes).

    `clean=False` reproduces a plain split on `=`: the text between the first and
    second `=`, trimmed and stripped of outer quotes, doubled quotes left as they are.
    """
    c = as_column(line)
    if not clean:
        piece = F.get(F.split(c, "=", -1), 1)
        return F.regexp_replace(strip_whitespace(piece), r"^'+|'+$", "")
    after = strip_whitespace(F.regexp_extract(c, r"^[^=]*=([\s\S]*)$", 1))
    last_quote = F.length(after) - F.locate("'", F.reverse(after)) + 1
    inner = F.substring(after, F.lit(2), last_quote - 2)
    unquoted = strip_whitespace(F.replace(inner, F.lit("''"), F.lit("'")))
    return F.when(after.startswith("'"), unquoted).otherwise(after)


def split_city_state(label: Column | str, part: int, clean: bool = True) -> Column:
    """Piece `part` (0 city, 1 state) of a `CITY, STATE` label split on commas.

    A label without a comma has a null state; text after a second comma is
    dropped.  `clean=False` leaves the pieces untrimmed.
    """
    piece = F.get(F.split(as_column(label), ",", -1), part)
    return strip_whitespace(piece) if clean else piece
