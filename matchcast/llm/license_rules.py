"""The signature rules of the license scan.

Patterns apply to a text's lower-case words joined by single blanks, so no
pattern has to care for punctuation, case or line breaks.  A rule is tried only
on texts that have all of its keywords; bars part the spellings of a keyword.
"""

from __future__ import annotations

import re
from typing import NamedTuple

LICENSE = "(?:license|licence)"
#: The same with its endings, as in "MIT-licensed", and as a keyword.
LICENSED = f"{LICENSE}[ds]?"
LICENSE_WORDS = "license|licence|licensed|licenced|licenses|licences"

#: label, pattern of its name, words that every such name contains
NAMES = [
    ("mit-0", "mit (?:0|no attribution)", ("mit",)),
    ("apache-2", "apache(?: software)?(?: license| licence)?(?: version| ?v)? ?2(?: 0)?", ("apache|apache2|apachev2",)),
    ("apache-1", "apache(?: software)?(?: license| licence)?(?: version| ?v)? ?1(?: [01])?", ("apache|apache1|apachev1",)),
    ("gpl-3", "(?:gnu )?(?:general public license|gpl)(?: version| ?v)? ?3(?: 0)?", ()),
    ("gpl-2", "(?:gnu )?(?:general public license|gpl)(?: version| ?v)? ?2(?: 0)?", ()),
    ("gpl", "(?:gnu general public license|gnu gpl|gpl)", ()),
    ("lgpl-3", "(?:gnu )?(?:lesser general public license|lgpl)(?: version| ?v)? ?3(?: 0)?", ()),
    ("lgpl-2.1", "(?:gnu )?(?:lesser general public license|lgpl)(?: version| ?v)? ?2 1", ()),
    ("lgpl-2", "(?:gnu )?(?:library general public license|lgpl)(?: version| ?v)? ?2(?: 0)?", ()),
    ("lgpl", "(?:gnu (?:lesser|library) general public license|gnu lgpl|lgpl)", ()),
    ("agpl-3", "(?:gnu )?(?:affero general public license|agpl)(?: version| ?v)? ?3(?: 0)?", ()),
    ("agpl", "(?:gnu affero general public license|gnu agpl|agpl)", ()),
    ("gfdl", "(?:gnu free documentation license|gfdl)", ()),
    ("bsd-2", "(?:bsd 2 clause|2 clause bsd|simplified bsd)", ()),
    ("bsd-3", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)", ("bsd",)),
    ("bsd-4", "(?:bsd 4 clause|4 clause bsd|original bsd)", ("bsd",)),
    ("bsd-0", "(?:0bsd|bsd zero clause|zero clause bsd)", ()),
    ("mpl-2", "(?:mozilla public license|mpl)(?: version| ?v)? ?2(?: 0)?", ()),
    ("mpl-1.1", "(?:mozilla public license|mpl)(?: version| ?v)? ?1 1", ()),
    ("mpl", "(?:mozilla public license|mpl)", ()),
    ("epl-2", "(?:eclipse public license|epl)(?: version| ?v)? ?2(?: 0)?", ()),
    ("epl-1", "(?:eclipse public license|epl)(?: version| ?v)? ?1(?: 0)?", ()),
    ("epl", "eclipse public license", ("eclipse",)),
    ("eupl", "(?:european union public licence|eupl)(?: version| ?v)?(?: ?1 [012])?", ()),
    ("cddl", "(?:common development and distribution license|cddl)(?: version| ?v)?(?: ?1 [01])?", ()),
    ("cpl", "common public license(?: version| ?v)?(?: ?1 0)?", ("common",)),
    ("unlicense", "(?:the )?unlicense", ("unlicense",)),
    ("wtfpl", "(?:wtfpl|do what the fuck you want to public license)", ()),
    ("artistic-2", "artistic(?: license)? 2(?: 0)?", ("artistic",)),
    ("busl", "(?:business source|busl 1 1)", ()),
    ("sspl", "(?:server side public license|sspl)", ()),
    ("elastic", "elastic(?: license)? 2(?: 0)?", ("elastic",)),
    ("ofl", "(?:sil )?(?:open font|ofl)(?: license)?(?: version)?(?: 1 1)?", ()),
    ("ms-pl", "(?:microsoft public|ms pl)", ()),
    ("ms-rl", "(?:microsoft reciprocal|ms rl)", ()),
    ("afl", "academic free(?: license)?(?: version| ?v)?(?: ?3 0)?", ("academic",)),
    ("osl", "open software license(?: version| ?v)?(?: ?3 0)?", ("software",)),
    ("odbl", "(?:open database|odbl)(?: license)?(?: v?1 0)?", ()),
    ("odc-by", "(?:open data commons attribution|odc by)(?: license)?(?: v?1 0)?", ()),
    ("pddl", "(?:public domain dedication and license|pddl)", ()),
    ("cc0", "(?:cc0|cc zero|creative commons zero)(?: 1 0)?(?: universal)?", ()),
    ("cc-by-nc-nd", "(?:cc|creative commons) (?:by nc nd|attribution noncommercial noderivatives)(?: [1-4] [05])?", ()),
    ("cc-by-nc-sa", "(?:cc|creative commons) (?:by nc sa|attribution noncommercial sharealike)(?: [1-4] [05])?", ()),
    ("cc-by-nc", "(?:cc|creative commons) (?:by nc|attribution noncommercial)(?: [1-4] [05])?", ()),
    ("cc-by-nd", "(?:cc|creative commons) (?:by nd|attribution noderivatives)(?: [1-4] [05])?", ()),
    ("cc-by-sa", "(?:cc|creative commons) (?:by sa|attribution sharealike)(?: [1-4] [05])?", ()),
    ("cc-by", "(?:cc by|creative commons attribution)(?: [1-4] [05])?", ()),
    ("openrail", "(?:creativeml |bigscience )?open ?rail(?: m)?", ()),
    ("llama", "llama [23](?: [1-3])? community", ("llama",)),
    ("gemma", "gemma terms of use", ("gemma",)),
]

#: The same for names that also mean a product, a school or an ordinary word
ORDINARY_NAMES = [
    ("mit", "(?:mit|mit x11|mit expat|expat)", ()),
    ("bsd", "bsd", ("bsd",)),
    ("bsd-2", "freebsd", ("freebsd",)),
    ("isc", "isc", ("isc",)),
    ("zlib", "(?:zlib|zlib libpng)", ("zlib",)),
    ("artistic", "(?:perl )?artistic", ("artistic",)),
    ("boost", "(?:boost software|boost|bsl 1 0)", ()),
    ("psf", "(?:python software foundation|psf)", ()),
    ("php", "php(?: license)? 3(?: 01?)?", ("php",)),
    ("ruby", "ruby", ("ruby",)),
    ("openssl", "openssl", ("openssl",)),
    ("postgresql", "postgresql", ("postgresql",)),
    ("ncsa", "(?:university of illinois ncsa|ncsa)(?: open source)?", ("ncsa",)),
]

UNDER = "under (?:the )?(?:terms of )?(?:the |an? )?"
#: how a name is used: pattern around it, words needed, confidence; earlier forms have priority.
#: "Under Apache 2.4" speaks of a server, so no further digit may follow a version.
FORMS = [
    ("spdx license identifier {name}", ("spdx",), 1.0),
    (f"{UNDER}{{name}}(?! [1-9]\\b)(?: {{license}})?", ("under",), 0.9),
    ("{licensed} (?:is |as |type |terms )?{name}", (LICENSE_WORDS,), 0.7),
    ("{name}(?: style)? {licensed}", (LICENSE_WORDS,), 0.6),
]

#: An ordinary name must stand by a word for license, also after "under".
ORDINARY_FORMS = [FORMS[0], (f"{UNDER}{{name}}(?: style)? {{license}}", ("under",), 0.9), *FORMS[2:]]

#: clauses that only one license's own text has
CLAUSES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ("hereby", "granted")),
    ("apache-2", "you may not use this file except in compliance with the license", ("except", "compliance")),
    ("apache-2", "apache org licenses license 2 0", ("apache", "licenses")),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ("redistribution",)),
    ("bsd-3", "neither the name of .{1,80}? nor the names of its contributors may be used", ("neither", "contributors")),
    ("gpl", "gnu org licenses gpl", ("gnu", "licenses")),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", ("redistribute", "gnu")),
    ("lgpl", "gnu org licenses lgpl", ("gnu", "licenses")),
    ("agpl", "gnu org licenses agpl", ("gnu", "licenses")),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", ("permission", "fee")),
    ("mpl-2", "mozilla org mpl 2 0", ("mozilla",)),
    ("unlicense", "this is free and unencumbered software released into the public domain", ("unencumbered",)),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors", ("warranty", "authors")),
    ("boost", "boost org license 1 0", ("boost",)),
    ("cc0", "creativecommons org publicdomain zero 1 0", ("creativecommons",)),
    ("public-domain", "(?:released |placed |dedicated )(?:in|into|to) the public domain", ("public", "domain")),
    ("all-rights-reserved", "all rights reserved", ("rights", "reserved")),
    *(
        (f"cc-{kind}", f"creativecommons org licenses {kind.replace('-', ' ')} [1-4] [05]", ("creativecommons",))
        for kind in ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by")
    ),
]


class Rule(NamedTuple):
    label: str
    pattern: re.Pattern
    keywords: tuple[str, ...]
    score: float


def rules() -> list[Rule]:
    """All rules in order of priority: clauses, then every form of every name."""
    made = [Rule(label, re.compile(rf"\b{text}\b"), words, 0.95) for label, text, words in CLAUSES]
    for own_form, ordinary_form in zip(FORMS, ORDINARY_FORMS):
        uses = [(*own_form, *row) for row in NAMES] + [(*ordinary_form, *row) for row in ORDINARY_NAMES]
        for form, form_words, score, label, name, words in uses:
            name = re.sub(r"public licen[cs]e", f"public {LICENSE}", name)
            text = form.replace("{name}", name).replace("{license}", LICENSE).replace("{licensed}", LICENSED)
            made.append(Rule(label, re.compile(rf"\b{text}\b"), (*form_words, *words), score))
    return made
