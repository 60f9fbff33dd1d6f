"""String normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def mailbox(email: Column) -> Column:
    """The mailbox behind an address: without white space around it, ASCII letters lower-cased, and any
    ``+tag`` removed from the part before the first ``@``
    (``" A.B+x@Mail.com"`` -> ``"a.b@mail.com"``)."""
    e = F.translate(F.regexp_replace(email, r"^\s+|\s+$", ""), UPPER, LOWER)
    at = F.instr(e, "@")
    local = F.substring_index(e, "@", 1)
    domain = F.when(at > 0, F.substr(e, at)).otherwise(F.lit(""))
    return F.concat(F.substring_index(local, "+", 1), domain)
