"""Recognising licences sentence by sentence, in DataFrame functions only.

Licence texts are reflowed, renamed and quoted in part, but their sentences stay. Known licence sentences are
looked for in the normalised text, from one place where a sentence may end to another. Such places inside a known
sentence are passed over, since ``v. 2.0``, ``free software: you can`` and a line that happens to start with a
capital look like ends too. This gives a sequence of identifiers. Rules are then tried in order: a rule takes its identifiers out of the sequence and names a licence, so a specific rule
that comes first keeps a general one from claiming the same sentences.

The sentences and rules are parameters; those below cover the notices found most often in text and code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names that stand alone in a line such as "SPDX-License-Identifier: MIT".
TAGGED = [
    "MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later",
    "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only", "AGPL-3.0-or-later", "MPL-2.0",
    "Unlicense", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0",
]


def tag_forms(name: str) -> list[str]:
    """A tag line with this name, normalised. The older names of the GNU licences leave out "only"."""
    plain = re.sub("[^a-z0-9]+", " ", f"SPDX-License-Identifier: {name}".lower())
    return [plain, plain.removesuffix(" only")] if plain.endswith(" only") else [plain]


# Identifier: the sentences it stands for, normalised (lower case, runs of other characters than letters and
# digits as one space). A version number is part of the sentence.
SENTENCES = {
    "mit-name": ["released under the mit license", "licensed under the mit license", "the mit license", "mit license",
                 "this project is licensed under the mit license", "distributed under the mit license"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "as-is": ["the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"],
    "isc-grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"],
    "apache-2-name": ["licensed under the apache license version 2 0", "licensed under the apache license version 2 0 the license", "apache license version 2 0", "released under the apache license version 2 0"],
    "apache-comply": ["you may not use this file except in compliance with the license"],
    "apache-copy": ["you may obtain a copy of the license at http www apache org licenses license 2 0"],
    "gpl-3-name": ["this work is licensed under the gnu general public license version 3", "licensed under the gnu general public license version 3", "gnu general public license version 3", "released under the gnu general public license version 3"],
    "gpl-2-name": ["licensed under the gnu general public license version 2", "gnu general public license version 2", "this work is licensed under the gnu general public license version 2"],
    "gpl-3-or-later": ["this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version"],
    "gpl-2-or-later": ["this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version"],
    "gpl-2-only": ["this program is free software you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation",
                   "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 2 of the license",
                   "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation version 2"],
    "lgpl-2.1-or-later": ["this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version"],
    "lgpl-3-or-later": ["this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
                        "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version"],
    "agpl-3-or-later": ["this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"],
    "bsd-endorse": ["neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"],
    "mpl-2-name": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "cc0-name": ["licensed under cc0 1 0", "released under cc0 1 0"],
    "cc-by-4": ["licensed under cc by 4 0", "this work is licensed under a creative commons attribution 4 0 international license"],
    "cc-by-sa-4": ["licensed under cc by sa 4 0", "this work is licensed under a creative commons attribution sharealike 4 0 international license"],
    "cc-by-nc-4": ["licensed under cc by nc 4 0", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"],
    "reserved": ["all rights reserved"],
    **{f"tag-{name}": tag_forms(name) for name in TAGGED},
}

# Licence, and the identifiers that follow one another in it. Tried from the top.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-name", "mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant", "as-is"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-2-name", "apache-comply", "apache-copy"]),
    ("Apache-2.0", ["apache-2-name"]),
    ("GPL-3.0-or-later", ["gpl-3-or-later"]),
    ("GPL-2.0-or-later", ["gpl-2-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-or-later"]),
    ("AGPL-3.0-or-later", ["agpl-3-or-later"]),
    ("Unlicense", ["unlicense"]),
    ("GPL-2.0-only", ["gpl-2-only"]),
    ("GPL-3.0-only", ["gpl-3-name"]),
    ("GPL-2.0-only", ["gpl-2-name"]),
    ("MIT", ["mit-name"]),
    ("MPL-2.0", ["mpl-2-name"]),
    ("CC0-1.0", ["cc0-name"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("all rights reserved", ["reserved"]),
    *((name, [f"tag-{name}"]) for name in TAGGED),
]


def normalised(text: Column) -> Column:
    """Letters a–z and digits of a text in lower case, with ``|`` for every gap where a sentence may end and a space
    for every other one. It may end at ``.``, ``!``, ``?``, ``:`` or ``;`` before white space, and at the end of a
    line before one that starts with a capital or has no letters or digits. Comment marks before a line do not count.
    An ``SPDX-License-Identifier`` always fills the rest of its line; a ``+`` after its name means "or later"."""
    text = F.translate(text, "|", " ")
    tagged = F.regexp_replace(F.regexp_replace(text, r"(SPDX-License-Identifier:[ \t]*[\w.-]+)\+", "$1-or-later"), r"(SPDX-License-Identifier:[^\n]*)", "|$1|")
    text = F.when(F.contains(text, F.lit("SPDX-License-Identifier:")), tagged).otherwise(text)
    ends = F.regexp_replace(text, r"[.!?:;]+(?=\s|$)|\n(?=[^\p{L}\p{N}\n]*(?:\n|\p{Lu}|$))", "|")
    return F.regexp_replace(F.regexp_replace(F.lower(ends), "[^a-z0-9|]+", " "), r" ?\|[ |]*", "|")


def recognise_licences(docs: DataFrame, known: dict[str, list[str]] | None = None,
                       rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """Per document: ``sentence_ids`` in text order, the ``licences`` they make up, and ``unmatched`` identifiers.

    A licence appears once per document, in the order of the rules. Documents without licence sentences (null
    and empty texts too) have three empty lists. Repeated rows are judged alike, an empty table gives no rows,
    other columns are ignored.
    """
    known, rules = known or SENTENCES, rules or RULES
    table = F.create_map(*[F.lit(x) for name, forms in known.items() for form in forms for x in (form, name)])
    # Longer forms first, so that one which begins like another is not cut short.
    forms = sorted((form for forms in known.values() for form in forms), key=len, reverse=True)
    pattern = r"(?<![^|])(?:" + "|".join(form.replace(" ", "[ |]") for form in forms) + r")(?![^|])"
    matches = F.regexp_extract_all(F.trim(normalised(F.coalesce("text", F.lit("")))), F.lit(pattern), F.lit(0))
    found = docs.select("doc_id", F.transform(matches, lambda s: F.element_at(table, F.translate(s, "|", " "))).alias("sentence_ids"))
    steps = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit("".join(f"<{i}>" for i in ids)).alias("ids")) for name, ids in rules])
    start = F.struct(F.array_join(F.transform("sentence_ids", lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "").alias("left"),
                     F.array().cast("array<string>").alias("licences"))

    def apply(state: Column, rule: Column) -> Column:
        holds = F.contains(state["left"], rule["ids"])
        return F.when(holds, F.struct(F.replace(state["left"], rule["ids"], F.lit("|")).alias("left"),
                                      F.array_append(state["licences"], rule["licence"]).alias("licences"))).otherwise(state)

    judged = found.withColumn("state", F.when(F.size("sentence_ids") > 0, F.aggregate(steps, start, apply)).otherwise(start))
    return judged.select("doc_id", "sentence_ids", F.array_distinct("state.licences").alias("licences"),
                         F.regexp_extract_all("state.left", F.lit("<([^>]+)>"), F.lit(1)).alias("unmatched"))
