"""URL building and URL text tests, as native Column expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Up to so many keywords are looked for one by one, which is fastest for a few.
FEW_KEYWORDS = 100


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url: Column | str) -> Column:
    """Lower-cased host of a URL: the authority after the first '//', without
    ``userinfo@`` and ``:port``; null when the URL has no '//'."""
    u = _col(url)
    authority = F.regexp_extract(u, r"//([^/?#]*)", 1)
    hostport = F.substring_index(authority, "@", -1)
    host = F.regexp_replace(hostport, r":[0-9]*$", "")
    return F.when(u.contains("//"), F.lower(host))


def upgrade_thumbnail_url(
    url: Column | str,
    host: str = "stockvista.example",
    small: str = "?w=280&h=390",
    large: str = "?w=800&h=600",
) -> Column:
    """Swap a gallery thumbnail size for the large one.

    Only URLs that contain ``host`` and a ``?w=`` query are touched; every
    occurrence of ``small`` is replaced by ``large``.  Case-sensitive.
    """
    u = _col(url)
    return F.when(
        u.contains(host) & u.contains("?w="), F.replace(u, F.lit(small), F.lit(large))
    ).otherwise(u)


def first_non_empty(*cols: Column | str) -> Column:
    """First argument that is neither null nor ''."""
    return F.coalesce(*[F.nullif(_col(c), F.lit("")) for c in cols])


def keyword_pattern(keywords: Iterable[str]) -> str:
    """A regular expression that finds any of the keywords.

    Keywords that begin alike share their beginning, so that each place in a
    text is tried for all of them at once.
    """
    branches = []
    for _, group in groupby(sorted(set(keywords)), key=lambda word: word[:1]):
        words = list(group)
        start = commonprefix(words)
        # Where a keyword ends, longer ones needn't be looked for.
        rest = "" if start in words else keyword_pattern(word[len(start) :] for word in words)
        branches.append(re.escape(start) + rest)
    return f"(?:{'|'.join(branches)})"


def contains_any(text: Column | str, keywords: Sequence[str]) -> Column:
    """True when ``text`` contains any keyword as a substring (false for none or null text)."""
    t = _col(text)
    if not keywords:
        return F.lit(False)
    if len(keywords) > FEW_KEYWORDS:
        test = t.rlike(keyword_pattern(keywords))
    else:
        test = reduce(lambda a, b: a | b, [t.contains(k) for k in keywords])
    return F.coalesce(test, F.lit(False))


def gallery_search_url(base: str, query: Column | str) -> Column:
    """``base/search/<query>/`` with every space written as %20 and nothing else escaped."""
    return F.concat(
        F.lit(base.rstrip("/") + "/search/"), F.replace(_col(query), F.lit(" "), F.lit("%20")), F.lit("/")
    )


def listing_slug(query: Column | str, keep_commas: bool = False) -> Column:
    """Location slug: commas dropped (unless kept), spaces turned into '-'."""
    q = _col(query)
    if not keep_commas:
        q = F.replace(q, F.lit(","), F.lit(""))
    return F.replace(q, F.lit(" "), F.lit("-"))


def listing_search_url(
    base: str, query: Column | str, page: Column | str, keep_commas: bool = False
) -> Column:
    """``base/homes/<slug>_rb/<page>_p/``."""
    return F.concat(
        F.lit(base.rstrip("/") + "/homes/"),
        listing_slug(query, keep_commas),
        F.lit("_rb/"),
        _col(page).cast("string"),
        F.lit("_p/"),
    )


def coco_image_url(base: str, image_id: Column | str) -> Column:
    """``base/<id zero-padded to 12 digits>.jpg``; longer ids are not cut."""
    return F.format_string(base.rstrip("/") + "/%012d.jpg", _col(image_id))
