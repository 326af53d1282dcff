"""Name the licence of every file from its header or from the nearest licence file.

Notices are compared with licence templates by the cosine of sparse TF-IDF
vectors, one join on terms.  A notice is a line that speaks of a licence, the
whole block of legal lines around it, or a licence file as a whole; the templates
are one-line notices, the standard headers and the full licence texts.  A file without a notice of its own inherits from the nearest directory
above it that holds a licence file.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import checkpoint_dir

# How common licences are announced, in files under them and in their own text.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License)"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY SA 4.0"),
]
HEADERS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   "writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT "
                   "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
                   "language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
]
GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
       ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
GNU_TERMS = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public "
             "License as published by the Free Software Foundation, either version {1} of the License, or (at your "
             "option) any later version.")
GNU_REST = (" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
            "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for "
            "more details. You should have received a copy of the GNU {0} Public License along with this program")
# Every version has each form, so that only its name and number tell it from the others.
GNU_FORMS = [
    "GNU {0} Public License version {1}", GNU_TERMS,
    GNU_TERMS + GNU_REST + ". If not, see <https://www.gnu.org/licenses/>.",
    GNU_TERMS + GNU_REST + "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, "
                           "MA 02110-1301 USA."]
FULL_TEXTS = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0"]
NOTICE = r"(?i)licen[cs]|copying|permission is hereby|redistribution and use|creative commons"
# Lines that go on with a notice, and the mark of those that don't.
LEGAL = NOTICE + r"|copyright|software|warrant|liab|redistribut|provided|conditions|damages|permission|merchantab"
# Lines of a full licence text, which may be code as well.
WIDE = LEGAL + r"|cop(y|ies)|program|librar|patent|source|distribut|terms|rights|contribut|party|work|covered"
OTHER = "\x01"
LICENSE_FILE = r"(?i)(^|/)(un)?(licen[cs]e|copying|notice)[^/]*$"


def all_templates() -> list[tuple[str, str]]:
    """One-line notices, SPDX tags, standard headers and full texts."""
    gnu = [(name, form.format(kind, version)) for name, kind, version in GNU for form in GNU_FORMS]
    folder = package_files("cohortlens.llm") / "license_texts"
    full = {name: (folder / f"{name}.txt").read_text("utf-8") for name in FULL_TEXTS}
    # The Affero licence is the GPL but for its name and one section.
    full["AGPL-3.0"] = full["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in sorted({n for n, _ in TEMPLATES + HEADERS + gnu} | set(full))]
    later = [(name, f"SPDX-License-Identifier: {name}-{scope}") for name, _, _ in GNU for scope in ("only", "or-later")]
    return TEMPLATES + HEADERS + gnu + list(full.items()) + tags + later


def _blocks(lines: Column, legal: str, gap: int) -> Column:
    """Runs of legal lines with at most ``gap`` others between them."""
    marked = F.array_join(F.transform(lines, lambda line: F.when(line.rlike(legal), line).otherwise(
        F.concat(F.lit(OTHER), line))), "\n")
    runs = F.split(marked, f"{OTHER}[^\n]*(?:\n{OTHER}[^\n]*){{{gap}}}")
    ends = f"^\n?(?:{OTHER}[^\n]*\n?){{0,{gap}}}|(?:\n{OTHER}[^\n]*){{0,{gap}}}\n?$"
    return F.transform(runs, lambda run: F.translate(F.regexp_replace(run, ends, ""), OTHER, ""))


def _terms(text: Column) -> Column:
    words = F.transform(F.split(F.lower(text), r"[^a-z0-9.]+"), lambda w: F.trim(w, F.lit(".")))
    return F.filter(words, lambda w: w != "")


def match_templates(notices: DataFrame, templates: DataFrame, min_cosine: float) -> DataFrame:
    """The most similar template of each distinct ``notice``, if similar enough.

    ``templates`` has ``license`` and ``template``.  Terms are weighted by how
    few templates hold them.  Returns ``notice``, ``license`` and ``cosine``; of
    equally similar templates the first by name is taken.
    """
    # Long texts go by their hashes, as every term carries one.
    own = (templates.select("license", F.sha2("template", 256).alias("template"), F.explode(_terms(F.col("template"))).alias("term"))
           .groupBy("license", "template", "term").count())
    total = templates.agg(F.count(F.lit(1)).alias("total"))
    weight = own.groupBy("term").agg(F.count(F.lit(1)).alias("df")).join(F.broadcast(total)).select(
        "term", F.log((F.col("total") + 1) / (F.col("df") + 0.5)).alias("weight"))
    vectors = own.join(weight, "term").select(
        "license", "template", "term", (F.col("count") * F.col("weight")).alias("there"))
    vectors = vectors.withColumn("there", F.col("there") / F.sqrt(
        F.sum(F.col("there") ** 2).over(Window.partitionBy("license", "template"))))
    # A term that no template has weighs as much as the rarest.
    rarest = weight.agg(F.max("weight").alias("rarest"))
    texts = notices.select("notice").distinct()
    terms = texts.select(F.sha2("notice", 256).alias("notice"), F.explode(_terms(F.col("notice"))).alias("term"))
    weighed = terms.groupBy("notice", "term").count().join(weight, "term", "left").join(F.broadcast(rarest)).select(
        "notice", "term", (F.col("count") * F.coalesce("weight", "rarest")).alias("here"))
    norm = weighed.groupBy("notice").agg(F.sqrt(F.sum(F.col("here") ** 2)).alias("norm"))
    cosines = (weighed.join(vectors, "term").groupBy("notice", "license", "template")
               .agg(F.sum(F.col("here") * F.col("there")).alias("dot")).join(norm, "notice")
               .select("notice", "license", F.round(F.col("dot") / F.col("norm"), 6).alias("cosine"))
               .where(F.col("cosine") >= min_cosine))
    best = cosines.groupBy("notice").agg(F.min(F.struct((-F.col("cosine")).alias("a"), "license")).alias("_best"))
    best = best.withColumnRenamed("notice", "_hash")
    return texts.join(best, F.sha2("notice", 256) == F.col("_hash")).select(
        "notice", F.col("_best.license").alias("license"), (-F.col("_best.a")).alias("cosine"))


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] | None = None, path_col: str = "path",
                  text_col: str = "text", min_cosine: float = 0.5) -> DataFrame:
    """Add ``license``, ``cosine`` and ``licensed_by`` to every file, and drop its text.

    ``licensed_by`` is the file itself or the directory whose licence file it
    inherits from.  All three replace columns of the same names, and are NULL
    where nothing is found.  Of several notices in a file, and several licence
    files in a directory, the most similar to its template counts, then the
    first by name.  A NULL text has no notice; a NULL path inherits nothing.
    """
    spark = files.sparkSession
    checkpoint_dir(spark)
    table = spark.createDataFrame(templates or all_templates(), "license string, template string")
    path, text = F.col(f"`{path_col}`"), F.col(f"`{text_col}`")
    lines = F.split(text, "\n")
    lines = F.when(text.rlike(NOTICE), F.filter(
        F.concat(lines, _blocks(lines, LEGAL, 3), _blocks(lines, WIDE, 10)), lambda part: part.rlike(NOTICE)))
    whole = F.coalesce(path.rlike(LICENSE_FILE), F.lit(False))
    own = [c for c in files.columns if c not in (text_col, "license", "cosine", "licensed_by")]
    rows = files.select(
        F.struct(*(F.col(f"`{c}`") for c in own)).alias("_own"), path.alias("_path"), whole.alias("_is_license"),
        F.coalesce(F.when(whole, F.concat(F.array(text), lines)).otherwise(lines), F.array().cast("array<string>")).alias("_notices"),
        F.monotonically_increasing_id().alias("_row")).checkpoint()

    notices = rows.select("_row", "_path", "_is_license", F.explode(F.array_distinct("_notices")).alias("notice"))
    known = notices.join(match_templates(notices, table, min_cosine), "notice")
    order = F.struct((-F.col("cosine")).alias("a"), "license")
    direct = known.groupBy("_row").agg(F.min(order).alias("_direct"))

    folder = F.regexp_replace("_path", "/?[^/]*$", "")
    holders = known.where("_is_license").groupBy(folder.alias("_above")).agg(F.min(order).alias("_found"))
    # Every directory and those above it, up to the root.
    steps = F.split("_folder", "/")
    above = F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/")))
    folders = rows.where("_path IS NOT NULL").select(folder.alias("_folder")).distinct()
    nearest = (folders.select("_folder", F.explode(F.array_distinct(above)).alias("_above")).join(holders, "_above")
               .groupBy("_folder").agg(F.max_by(F.struct("_above", "_found"), F.length("_above")).alias("_near")))

    joined = (rows.withColumn("_folder", folder).drop("_notices").join(direct, "_row", "left")
              .join(nearest, "_folder", "left"))
    found = F.coalesce("_direct", "_near._found")
    by = F.when(F.col("_direct").isNotNull(), F.col("_path")).otherwise(F.col("_near._above"))
    return joined.select(*(F.col("_own").getField(c).alias(c) for c in own), found["license"].alias("license"),
                         (-found["a"]).alias("cosine"), by.alias("licensed_by"))
