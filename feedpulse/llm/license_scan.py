"""Recognise licences in documents by their sentences.

Texts are cut into sentences and normalised (lower case, letters and digits
only).  Known licence sentences get identifiers, in order of their place where
line breaks alone part several; a version number or the like is part of the
pattern.  The sequence of identifiers of a document is then
matched against ordered rules: a rule names a licence and the sentences, in a
row, that grant it.  Sentences that a rule has used are not used again, so a
full licence text is not also taken for its short notice.

A null or empty text has no licence.  Rows are judged one by one, and a
repeated row alike; an empty table gives an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.sources.messages import table_path

# Known licence sentences: identifier and the pattern of the normalised sentence.
SENTENCES = {
    "apache2_notice": r"licensed under the apache license version 2( 0)?\b",
    "apache2_file": r"you may not use this file except in compliance with the license",
    "apache2_basis": r"distributed under the license is distributed on an as is basis",
    "mit_notice": r"\b(released|licensed|distributed) under the (terms of the )?mit license",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": r"the above copyright notice and this permission notice shall be included",
    "mit_warranty": r"the software is provided as is without warranty of any kind",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_endorse": r"neither the name of .* may be used to endorse or promote products",
    "gpl3_notice": r"licensed under the gnu general public license version 3",
    "gpl2_notice": r"licensed under the gnu general public license version 2",
    "gpl_grant": r"redistribute it and or modify it under the terms of the gnu general public license",
    "lgpl_notice": r"gnu lesser general public license",
    "cc_by_nc4_notice": r"licensed under (cc by nc|a creative commons attribution noncommercial) 4 0",
    "cc_by_sa4_notice": r"licensed under (cc by sa|a creative commons attribution sharealike) 4 0",
    "cc_by4_notice": r"licensed under (cc by|a creative commons attribution) 4 0",
    "cc0_notice": r"\bcc0\b|dedicated to the public domain",
    "reserved": r"all rights reserved",
}

# Ordered rules: the licence and its sentences in a row; longer texts first.
RULES = (
    ("MIT", ("mit_grant", "mit_condition", "mit_warranty")),
    ("Apache-2.0", ("apache2_notice", "apache2_file", "apache2_basis")),
    ("BSD-3-Clause", ("bsd_grant", "bsd_endorse")),
    ("Apache-2.0", ("apache2_notice",)),
    ("MIT", ("mit_notice",)),
    ("MIT", ("mit_grant",)),
    ("BSD-2-Clause", ("bsd_grant",)),
    ("GPL-3.0", ("gpl3_notice",)),
    ("GPL-2.0", ("gpl2_notice",)),
    ("GPL", ("gpl_grant",)),
    ("LGPL", ("lgpl_notice",)),
    ("CC-BY-NC-4.0", ("cc_by_nc4_notice",)),
    ("CC-BY-SA-4.0", ("cc_by_sa4_notice",)),
    ("CC-BY-4.0", ("cc_by4_notice",)),
    ("CC0-1.0", ("cc0_notice",)),
    ("All rights reserved", ("reserved",)),
)

# A sentence ends at closing punctuation before white space, or at an empty line.
_SENTENCE_END = r"(?<=[.!?;:])\\s+|\\n\\s*\\n"
_HINT = r"(?i)licen[sc]e|permission|copyright|redistribut|warrant|rights\W+reserved|public\W+domain|cc0|endorse"


def licence_sentences(docs: DataFrame) -> DataFrame:
    """doc_id and the identifiers of its licence sentences, in order, as one text such as ``|a|b|``."""
    known = ", ".join(f"struct(regexp_instr(s, r'{pattern}') AS place, '{name}' AS id)" for name, pattern in SENTENCES.items())
    return (docs.selectExpr("doc_id", f"filter(split(coalesce(CAST(text AS STRING), ''), '{_SENTENCE_END}'), "
                                      f"s -> s RLIKE r'{_HINT}') AS sentences")
            .selectExpr("doc_id", "transform(sentences, s -> trim(regexp_replace(lower(s), '[^\\\\p{L}\\\\p{N}]+', ' '))) AS s")
            .selectExpr("doc_id", f"flatten(transform(s, s -> array_sort(filter(array({known}), k -> k.place > 0)).id)) AS ids")
            .selectExpr("doc_id", "CASE WHEN size(ids) = 0 THEN '' ELSE concat('|', array_join(ids, '||'), '|') END AS ids"))


def scan_licences(docs: DataFrame) -> DataFrame:
    """doc_id, the licences found (in the order of the rules, each once) and the licence sentences."""
    left, found = F.col("ids"), []
    for licence, sentences in RULES:
        needle = F.lit("".join(f"|{s}|" for s in sentences))
        found.append(F.when(F.contains(left, needle), licence))
        # What a rule has used leaves a gap, so that its neighbours do not become one sequence.
        left = F.replace(left, needle, F.lit("/"))
    licences = F.array_distinct(F.array_compact(F.array(*found)))
    none = F.array().cast("array<string>")
    return licence_sentences(docs).select(
        "doc_id", F.when(F.col("ids") != "", licences).otherwise(none).alias("licences"),
        F.when(F.col("ids") != "", F.split(F.trim("ids", F.lit("|")), r"\|\|")).otherwise(none).alias("sentences"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences named in every document."""
    return scan_licences(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
