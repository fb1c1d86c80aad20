"""Host of a URL, read with a pattern rather than a URL parser.

A strict URL parser rejects the spaces, pipes and underscores that real access
logs contain; the rule here is the one the reports need: the host is the text
after the first ``://`` up to the first ``:``, ``/``, ``?`` or ``#``.  Case is
kept and the port is dropped.  A URL without ``://`` has no host.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lazy prefix up to the first "://", then the host characters.
HOST_PATTERN = r"(?s)^.*?://([^:/?#]*)"


def url_host(url: Column | str) -> Column:
    c = F.col(url) if isinstance(url, str) else url
    return F.when(F.instr(c, "://") > 0, F.regexp_extract(c, HOST_PATTERN, 1))
