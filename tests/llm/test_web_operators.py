"""URL rules, licence scans and text extraction on small inputs made up here."""

from __future__ import annotations

import html
import re

import pytest

from cohortlens.llm import html_extract, licenses, url_filter
from cohortlens.llm.url_filter import UrlRule


def test_longest_host_rule_wins(spark):
    urls = [None, "", "no scheme", "http://", "http://Example.COM/en/1", "https://www.example.com/en/1?x=/net/es/",
            "http://notexample.com/en/", "http://example.com", "http://a.b.net/es/x#y", "http://a.net/esx", "x://c.org/cart/1",
            "http://c.org/a.JPG", "http://c.org/a.jpg", "http://c.org/a.jpg/b", "http://example.com/en/1://b.net/es/"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate([*urls, urls[4]])], "page_id int, url string, token string")
    found = url_filter.filter_urls(pages, url_filter.HOST_RULES + url_filter.DEFAULT_RULES)
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()}
    assert found.count() == len(urls) + 1 and "token" in found.columns
    for i in (0, 1, 2, 3):
        assert rows[i] == ("", "", None, "allow")
    assert rows[4] == rows[15] == ("example.com", "/en/1", "example.com/en/", "block")
    assert rows[5] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert rows[6][2:] == ("com/", "allow") and rows[7] == ("example.com", "", None, "allow")
    assert rows[8][2:] == ("net/es/", "block") and rows[9][2:] == (None, "allow")
    assert [rows[i][3] for i in (10, 11, 12, 13)] == ["block", "allow", "block", "allow"]
    assert rows[14][2] == "example.com/en/"


def test_every_rule_behaves_like_its_pattern_alone(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "url")
    rules = [UrlRule(p, v) for p, v in [("example.com/", "a"), ("org/de/1*", "b"), ("*ththre*", "c"), ("m.*/fr/", "d")]]
    found = url_filter.filter_urls(pages, rules).collect()
    for row in found:
        fits = [r for r in rules if re.match(r.regex(), row["host"] + row["path"])]
        best = max(fits, key=lambda r: len(r.pattern), default=None)
        assert row["verdict"] == (best.verdict if best else "allow")


def test_licences_are_read_or_inherited(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = [("a/LICENSE", mit), ("a/b/c/x.py", "code"), ("a/b/y.py", f"# {apache}\ncode"), ("a/b/d/COPYING", apache),
             ("a/b/d/e/z.py", "code"), ("q/z.py", None), ("q/v.py", "the licence of the poet"), (None, mit), (None, None),
             ("a/b/c/x.py", "code")]
    table = spark.createDataFrame([(p, t, "own") for p, t in files], "path string, text string, notice string")
    found = licenses.scan_licenses(table)
    assert found.columns == ["path", "notice", "license", "cosine", "licensed_by"] and found.count() == len(files)
    rows = {(r["path"], r["license"], r["licensed_by"]) for r in found.collect()}
    assert rows == {("a/LICENSE", "MIT", "a/LICENSE"), ("a/b/c/x.py", "MIT", "a"), ("a/b/y.py", "Apache-2.0", "a/b/y.py"),
                    ("a/b/d/COPYING", "Apache-2.0", "a/b/d/COPYING"), ("a/b/d/e/z.py", "Apache-2.0", "a/b/d"),
                    ("q/z.py", None, None), ("q/v.py", None, None), (None, "MIT", None), (None, None, None)}


def test_standard_headers_and_licence_files_are_named(spark):
    def gnu(kind: str, version: str, end: str) -> str:
        return f"""#!/usr/bin/env python
# frobnicate - a tool made up for the test
# Copyright (C) 2019 Some Body
#
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {kind} Public License as published by
# the Free Software Foundation; either version {version} of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU {kind} Public License for more details.
#
# You should have received a copy of the GNU {kind} Public License
# along with this program{end}

import os
""" + "print(os.name)\n" * 50
    site = ".  If not, see <http://www.gnu.org/licenses/>."
    post = "; if not, write to the Free Software\n# Foundation, Inc., 59 Temple Place, Suite 330, Boston, MA  02111-1307  USA"
    expected = {f"{name}/{n}.py": (name, gnu(kind, version, end)) for n, end in enumerate((site, post)) for name, kind, version in licenses.GNU}
    for tag, name in (("MIT", "MIT"), ("GPL-2.0-only", "GPL-2.0"), ("GPL-3.0-or-later", "GPL-3.0"), ("Apache-2.0", "Apache-2.0"),
                      ("LGPL-2.1+", "LGPL-2.1"), ("BSD-2-Clause", "BSD-2-Clause"), ("Zlib", None)):
        expected[f"tag {tag}/a.c"] = name, f"// SPDX-License-Identifier: {tag}\nint x;"
    folder = licenses.package_files("cohortlens.llm") / "license_texts"
    for name in licenses.FULL_TEXTS:
        text = (folder / f"{name}.txt").read_text("utf-8")
        expected[f"full {name}/COPYING"] = name, text
        expected[f"inside {name}/a.c"] = name, f"/*\n{text}\n*/\n" + "int x;\n" * 20
    table = spark.createDataFrame([(path, text) for path, (_, text) in expected.items()], "path string, text string")
    found = {r["path"]: r["license"] for r in licenses.scan_licenses(table).collect()}
    assert found == {path: name for path, (name, _) in expected.items()}


def test_articles_of_the_tables(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    found = {r["page_id"]: r["text"] for r in html_extract.extract_main_text(pages).collect()}
    for row in pages.collect():
        article = re.search(r"(?s)<article>(.*?)(?:</article>|$)", row["html"])[1]
        blocks = (html.unescape(re.sub(r"</?b>|<br>", " ", part)) for part in re.split(r"</?(?:p|h1)>", article))
        assert found[row["page_id"]] == "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def test_template_text_is_learned_from_the_host(spark):
    def page(n: int) -> str:
        return (f"<body><div>Weather today</div><div class=sidebar>List {n}</div><div><h2>Title {n}</h2>"
                f"<p>Text&nbsp;{n} &amp; <i>more</i><ul><li>one {n}<li>two {n}</ul></div><div>All rights reserved</div>")
    # Made up for the test: unclosed and misplaced tags, comments, markup in attributes and scripts.
    odd = [None, "", "plain text", "a < b <p title='>'>c</p> <!-- <p>d</p> --> e", "<script>x</script><p>f<div>g</p>h",
           "<div>" * 3000 + "deep", "<p unclosed", "<main><p>in</main><p>out", "<title>t</title><form>i</form><p>j<br>k"]
    rows = [(n, "http://one.org/x", page(n), "own") for n in range(8)] + [(100 + n, None, t, "own") for n, t in enumerate(odd)]
    table = spark.createDataFrame(rows, "page_id int, url string, html string, host string")
    found = {r["page_id"]: r["text"] for r in html_extract.extract_main_text(table).collect()}
    for n in range(8):
        assert found[n] == f"Title {n}\nText {n} & more\none {n}\ntwo {n}"
    assert [found[100 + n] for n in range(len(odd))] == [
        "", "", "plain text", "a < b\nc\ne", "f\ng\nh", "deep", "", "in", "j k"]


def text_of(page: str) -> str:
    return html_extract.main_text(html_extract.parse(page), set())


def test_articles_are_kept_whatever_their_names():
    for page in ("<article class='post category-social'><p>text</article>", "<div class='site has-sidebar'><p>text</div>",
                 "<article class=comments-open><p>text</article>", "<article class=social><p>text</article>",
                 "<form id=f><div class=widget><article><p>text</article></div></form>",
                 "<article><p>text</article><div class=comments><article><p>a reply</article></div>",
                 "<p>text<div class=site-footer>address</div><div class='wide sidebar'>list</div>"):
        assert text_of(f"<body class=has-sidebar>{page}</body>") == "text", page


def test_headings_that_all_articles_of_a_host_have_are_kept(spark):
    rows = [(n, "http://food.org/x", f"<div>Recipes</div><article><h2>Ingredients</h2><p>{n} eggs</p></article>") for n in range(8)]
    found = html_extract.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {n: f"Ingredients\n{n} eggs" for n in range(8)}


def test_blocks_close_in_balance_at_any_depth():
    deep = "<div>" * 200 + "<p>deep</p><nav><div>menu</div>more</nav>" + "</div>" * 200
    assert text_of(f"<div><article>{deep}<p>after</p></article>out</div>") == "deep\nafter"
    assert text_of("<div>" * 200 + "out<article><p>in</article>out" + "</div>" * 200) == "in"


def test_matching_pairs_the_most_nodes():
    a = html_extract.parse("<div><h1>a</h1><p>b</p><ul><li>c</ul></div>")
    b = html_extract.parse("<div><p>x</p><table><tr><td>y</table><ul><li>z<li>w</ul></div>")
    pairs = {(x.label, x.own_text(), y.own_text()) for x, y in html_extract.align(a, b).items()}
    assert {("p", "b", "x"), ("li", "c", "z")} <= pairs and not any(label == "h1" for label, _, _ in pairs)


@pytest.mark.parametrize("operator, schema", [
    (lambda df: url_filter.filter_urls(df, url_filter.HOST_RULES), "url string"),
    (licenses.scan_licenses, "path string, text string"), (html_extract.extract_main_text, "url string, html string")])
def test_empty_tables(spark, operator, schema):
    assert operator(spark.createDataFrame([], schema)).count() == 0
