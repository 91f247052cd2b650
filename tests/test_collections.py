"""End-to-end collections on a small hand-built tables folder (all rows made up for the tests)."""

from __future__ import annotations

import datetime
import hashlib
import os

from picsift.plans import collections
from picsift.schemas import HTML_PAGES, MANIFEST, SEARCH_SPECS, START_URLS, TABLES
from tests.builders import log_frame, log_row, png_head

T0 = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)


def _h(url: str) -> str:
    return hashlib.md5(url.encode("utf-8")).hexdigest()[:8]


THUMB = "https://images.stockvista.example/p/1.jpeg?w=280&h=390"
LARGE = "https://images.stockvista.example/p/1.jpeg?w=800&h=600"
SMALL = "https://images.stockvista.example/p/2.png"
SEED_A = "https://seeds.example/a.JPG"
SEED_B = "https://seeds.example/b.png"
LIVING = "https://www.homes.example/fp/living-room-1.jpg"
BATH = "https://www.homes.example/fp/bath-2.jpg"
PROPERTY = "https://www.homes.example/homedetails/1-Main/11_zpid/"

GALLERY_HTML = f'<html><body><img class="photo-item__img" src="{THUMB}"><img class="photo-item__img" data-src="{SMALL}"></body></html>'
SEARCH_HTML = '<html><body><a data-test="property-card-link" href="/homedetails/1-Main/11_zpid/">x</a></body></html>'
LISTING_HTML = (
    "<html><body>"
    + "".join(f'<img class="photo" src="/fp/bath-{i}.jpg">' for i in range(2, 11))
    + '<img class="photo" src="/fp/living-room-1.jpg">'
    + "</body></html>"
)
LISTING_HTML_FIRST = '<html><body><img class="photo" src="/fp/living-room-1.jpg"></body></html>'


def _write_tables(spark, root: str, listing_html: str) -> None:
    empty = {name: spark.createDataFrame([], schema) for name, schema in TABLES.items()}
    tables = dict(empty)
    tables["search_specs"] = spark.createDataFrame(
        [(1, "gallery", 0, "tv wall", None, 1, T0), (2, "listing", 0, "Town, ST", None, 1, T0)], SEARCH_SPECS
    )
    tables["html_pages"] = spark.createDataFrame(
        [
            (10, 1, "gallery_search", 1, "https://www.stockvista.example/search/tv%20wall/", 200, T0, GALLERY_HTML),
            (20, 1, "listing_search", 2, "https://www.homes.example/homes/Town-ST_rb/1_p/", 200, T0, SEARCH_HTML),
            (30, 1, "listing", None, PROPERTY, 200, T0, listing_html),
            (31, 1, "listing", None, "https://www.homes.example/homedetails/9-Elm/99_zpid/", 200, T0, LISTING_HTML_FIRST),
        ],
        HTML_PAGES,
    )
    tables["start_urls"] = spark.createDataFrame(
        [(1, 1, 0, SEED_A, "living_room", T0), (2, 1, 1, "", None, T0), (3, 1, 2, SEED_A, None, T0),
         (4, 1, 3, SEED_B, "Living_Room", T0)],
        START_URLS,
    )
    big = png_head(1000, 800)
    tables["fetch_log"] = log_frame(spark, [
        log_row(1, source="sample_dataset", source_url=SEED_A, seq=(0, 0, 0, 0), body_head=big),
        log_row(2, source="sample_dataset", source_url=SEED_B, seq=(0, 0, 0, 3), status=404),
        log_row(3, source="gallery", source_url=LARGE, seq=(1, 0, 1, 0), search_term="tv wall", body_head=big),
        log_row(4, source="gallery", source_url=SMALL, seq=(1, 0, 1, 1), body_head=png_head(200, 100)),
        log_row(5, source="gallery", source_url=THUMB, seq=(1, 0, 1, 0), body_head=big),
        log_row(6, source="listing", source_url=LIVING, seq=(5, 0, 1, 0), body_head=png_head(300, 300),
                n_bytes=1024),
        log_row(7, source="listing", source_url=BATH, seq=(5, 0, 1, 1), body_head=big),
    ])
    tables["prior_manifest"] = spark.createDataFrame([], MANIFEST)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_keyless_collection(spark, out_dir):
    root = os.path.join(out_dir, "tables")
    _write_tables(spark, root, LISTING_HTML)
    got = sorted(tuple(r) for r in collections.keyless_collection(spark, root).collect())
    assert got == [
        ("gallery", LARGE, f"gallery_tv_wall_{_h(LARGE)}.jpeg", None, "tv wall", 1000, 800, 60000),
        ("sample_dataset", SEED_A, f"sample_000_{_h(SEED_A)}.jpg", "living_room", None, 1000, 800, 60000),
    ]


def test_listing_collection_caps_before_the_keyword_filter(spark, out_dir):
    root = os.path.join(out_dir, "tables")
    _write_tables(spark, root, LISTING_HTML)
    # the living-room photo is the 10th photo on the linked page: inside the cap of ten
    got = collections.listing_collection(spark, root).collect()
    assert [(r.source_url, r.filename, r.property_url, r.width) for r in got] == [
        (LIVING, f"listing_{_h(LIVING)}.jpg", PROPERTY, 300)
    ]
    _write_tables(spark, root, LISTING_HTML.replace("</body>", '<img class="photo" src="/fp/x.jpg"></body>')
                  .replace('<img class="photo" src="/fp/living-room-1.jpg">', "")
                  .replace("<body>", '<body><img class="photo" src="/fp/bath-0.jpg">'))
    assert collections.listing_collection(spark, root).count() == 0


def test_api_collection_writes_nothing_without_acceptances(spark, out_dir):
    root = os.path.join(out_dir, "tables")
    _write_tables(spark, root, LISTING_HTML)
    assert collections.api_collection(spark, root).count() == 0
