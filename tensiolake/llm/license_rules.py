"""Signature rules for software and content licences.

Patterns are regular expressions over a text's words: lower case, one blank between words, no
punctuation, so "Apache-2.0" reads ``apache 2 0``. Each licence has a label, its name, the words of its
SPDX identifier, and sentences of its text. Patterns know groups ``(?:a|b)``, sets ``[ab]``, ``.``, ``?``, ``*``, ``+`` and ``{m,n}``.
"""

from __future__ import annotations

import re
from typing import NamedTuple

V = r"(?: v(?:ersion)?)?"

LICENCES = [
    ("0bsd", r"(?:zero clause|0 clause|free public) bsd licen[cs]e", "0bsd", []),
    ("afl", rf"academic free licen[cs]e{V}(?: ?[123] ?[012]?)?", "afl 3 0", []),
    ("agpl", rf"(?:gnu )?affero general public licen[cs]e(?:{V} ?[13])?", "agpl 3 0",
     [r"interacting with it remotely through a computer network", r"gnu affero gpl licen[cs]e"]),
    ("apache", rf"apache(?: software)? licen[cs]e(?:{V} ?[12](?: [01])?)?", "apache 2 0",
     [r"you may not use this file except in compliance with the licen[cs]e.{0,80}apache", r"apache 2 0 licen[cs]e", r"apache v?2 licen[cs]e"]),
    ("artistic", r"artistic licen[cs]e(?: ?[12](?: 0)?)?", "artistic 2 0", [r"perl artistic licen[cs]e"]),
    ("beerware", r"beer ?ware licen[cs]e", "beerware", [r"you can buy me a beer in return"]),
    ("blueoak", r"blue oak model licen[cs]e", "blueoak 1 0 0", []),
    ("bsd", r"(?:new |modified |simplified |revised |original )?bsd(?: (?:[234]|two|three|four) clause)? licen[cs]e", "bsd(?: [1234] clause)?",
     [r"bsd style licen[cs]e", r"(?:2|3|4) clause bsd licen[cs]e",
      r"redistribution and use in source and binary forms with or without modification are permitted"]),
    ("bsl", r"boost software licen[cs]e(?: 1 0)?", "bsl 1 0", []),
    ("busl", r"business source licen[cs]e(?: 1 1)?", "busl 1 1", [r"the licen[cs]or hereby grants you the right to copy modify create derivative works"]),
    ("cc-by", r"cc by(?: [1-4] [05])?", "cc by [1-4] [05]", [r"(?:cc|creative commons) attribution licen[cs]e"]),
    ("cc-by", r"creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)? licen[cs]e", "cc by", []),
    ("cc-by-nc", r"creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported)? licen[cs]e", "cc by nc", []),
    ("cc-by-nc", r"cc by nc(?: [1-4] [05])?", "cc by nc [1-4] [05]", []),
    ("cc-by-nc-nd", r"cc by nc nd(?: [1-4] [05])?", "cc by nc nd", [r"attribution non ?commercial no ?deriv(?:s|atives).{0,40}licen[cs]e"]),
    ("cc-by-nc-sa", r"cc by nc sa(?: [1-4] [05])?", "cc by nc sa", []),
    ("cc-by-nc-sa", r"attribution non ?commercial share ?alike.{0,40}licen[cs]e", "cc by nc sa", []),
    ("cc-by-nd", r"cc by nd(?: [1-4] [05])?", "cc by nd", [r"attribution no ?deriv(?:s|atives).{0,40}licen[cs]e"]),
    ("cc-by-sa", r"cc by sa(?: [1-4] [05])?", "cc by sa", []),
    ("cc-by-sa", r"creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported)? licen[cs]e", "cc by sa", []),
    ("cc0", r"cc0(?: 1 0)?(?: universal)? licen[cs]e", "cc0 1 0", [r"cc0 public domain"]),
    ("cc0", r"(?:dedicated|dedicate|dedication) (?:it |this |them )?to the public domain", "cc0", []),
    ("cddl", r"common development and distribution licen[cs]e(?: 1 [01])?", "cddl 1 [01]", []),
    ("cecill", r"cecill(?: [abc])?(?: 2 [01])? (?:free software )?licen[cs]e", "cecill 2 1", [r"licence (?:de logiciel libre )?cecill"]),
    ("cpal", r"common public attribution licen[cs]e", "cpal 1 0", []),
    ("cpl", r"common public licen[cs]e(?: 1 0)?", "cpl 1 0", []),
    ("ecl", r"educational community licen[cs]e", "ecl 2 0", []),
    ("elastic", r"elastic licen[cs]e(?: 2 0)?", "elastic 2 0", [r"you may not provide the software to third parties as a hosted or managed service"]),
    ("epl", rf"eclipse public licen[cs]e(?:{V} ?[12](?: 0)?)?", "epl [12] 0", []),
    ("eupl", r"european union public licen[cs]e(?: 1 [12])?", "eupl 1 [12]", []),
    ("fair", r"fair licen[cs]e", "fair", []),
    ("gfdl", rf"(?:gnu )?free documentation licen[cs]e(?:{V} ?1 [123])?", "gfdl 1 [123]", [r"with no invariant sections no front cover texts"]),
    ("gpl", rf"gnu general public licen[cs]e(?:{V} ?[123])?", "gpl [123] 0",
     [r"under the terms of the gnu general public licen[cs]e as published by the free software foundation", r"gnu gpl licen[cs]e", r"gpl ?v?[23] licen[cs]e"]),
    ("hpnd", r"historical permission notice and disclaimer licen[cs]e", "hpnd", []),
    ("ipl", r"ibm public licen[cs]e", "ipl 1 0", []),
    ("isc", r"isc licen[cs]e", "isc", []),
    ("lgpl", rf"gnu (?:lesser|library) general public licen[cs]e(?:{V} ?[23](?: [01])?)?", "lgpl [23] [01]", [r"gnu lgpl licen[cs]e"]),
    ("libpng", r"libpng licen[cs]e(?: version 2)?", "libpng 2 0", []),
    ("llama", r"llama ?[234]?(?: [0-9])? community licen[cs]e(?: agreement)?", "llama [234]", []),
    ("lppl", r"latex project public licen[cs]e(?: 1 3c?)?", "lppl 1 3c?", []),
    ("mit", r"(?:the )?mit(?: x11)? licen[cs]e", "mit", [r"mit style licen[cs]e"]),
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy of this software", "mit no attribution", []),
    ("mpl", rf"mozilla public licen[cs]e(?:{V} ?[12](?: [01])?)?", "mpl [12] [01]", [r"this source code form is subject to the terms of the mozilla public licen[cs]e"]),
    ("ms-pl", r"microsoft public licen[cs]e", "ms pl", []),
    ("ms-rl", r"microsoft reciprocal licen[cs]e", "ms rl", []),
    ("mulan", r"mulan (?:psl|permissive software licen[cs]e)(?: v?[12])?", "mulanpsl 2 0", []),
    ("ncsa", r"(?:university of illinois )?(?:illinois )?ncsa open source licen[cs]e", "ncsa", []),
    ("odbl", r"open (?:data commons open )?database licen[cs]e", "odbl 1 0", []),
    ("odc-by", r"open data commons attribution licen[cs]e", "odc by 1 0", []),
    ("ofl", r"(?:sil )?open font licen[cs]e(?: 1 [01])?", "ofl 1 [01]", []),
    ("openrail", r"(?:creativeml |bigscience )?open ?rail(?: [ms]+)? licen[cs]e", "openrail", []),
    ("openssl", r"openssl licen[cs]e", "openssl", []),
    ("osl", r"open software licen[cs]e(?: [123] [01])?", "osl 3 0", []),
    ("pddl", r"(?:open data commons )?public domain dedication and licen[cs]e", "pddl 1 0", []),
    ("php", r"php licen[cs]e(?: 3 0[01]?)?", "php 3 01", []),
    ("postgresql", r"postgresql licen[cs]e", "postgresql", []),
    ("proprietary", r"proprietary licen[cs]e", "licenseref proprietary", [r"this is a proprietary licen[cs]ed work"]),
    ("python", r"python (?:software foundation )?licen[cs]e(?: 2 0)?", "python 2 0", [r"psf licen[cs]e agreement for python"]),
    ("qpl", r"q public licen[cs]e", "qpl 1 0", []),
    ("ruby", r"ruby licen[cs]e", "ruby", []),
    ("sspl", r"server side public licen[cs]e", "sspl 1 0", []),
    ("unicode", r"unicode(?: data files and software)? licen[cs]e", "unicode 3 0", []),
    ("unlicense", r"(?:the )?unlicen[cs]e", "unlicense", []),
    ("upl", r"universal permissive licen[cs]e", "upl 1 0", []),
    ("vim", r"vim licen[cs]e", "vim", []),
    ("w3c", r"w3c software(?: notice and| and document)? licen[cs]e", "w3c", []),
    ("wtfpl", r"do what the f[a-z]*k? you want to public licen[cs]e", "wtfpl", []),
    ("x11", r"x11 licen[cs]e", "x11", []),
    ("zlib", r"zlib(?: libpng)? licen[cs]e", "zlib", []),
    ("zpl", r"zope public licen[cs]e(?: 2 [01])?", "zpl 2 [01]", []),
]

#: Short names, which count only next to a word such as "license" or "released under".
SHORT_NAMES = [
    ("agpl", r"(?:gnu )?agpl(?: ?v?3(?: 0)?)?"),
    ("apache", r"apache(?: v?2(?: 0)?)?"),
    ("bsd", r"bsd(?: [234] clause)?"),
    ("cc0", r"cc0(?: 1 0)?"),
    ("epl", r"epl(?: ?v?[12](?: 0)?)?"),
    ("gpl", r"(?:gnu )?gpl(?: ?v?[123](?: 0)?)?"),
    ("isc", r"isc"),
    ("lgpl", r"(?:gnu )?lgpl(?: ?v?[23](?: [01])?)?"),
    ("mit", r"mit"),
    ("mpl", r"mpl(?: ?v?[12](?: [01])?)?"),
    ("wtfpl", r"wtfpl"),
    ("zlib", r"zlib"),
]
#: Ordinary wording that only looks like a licence's name; in German, "mit" means "with".
ORDINARY = [
    r"fair licen[cs]e (?:to|for|fees?)",
    r"(?:python|ruby|vim|php|unicode) licen[cs]e (?:plates?|keys?|fees?|numbers?|servers?)",
    r"licen[cs]e mit (?:de[mnr]|ein|eine[mnr]?|alle[mnr]?|keine[mnr]?|folgende[mnr]?|zus[^ ]+|ausnahmen?)",
]


class Rule(NamedTuple):
    """A pattern, characters that all its matches contain, its rank among overlapping finds and how sure it is."""

    label: str
    keyword: str
    pattern: str
    priority: int
    certainty: float


def keyword(pattern: str) -> str:
    """The longest run of characters that every match of a pattern contains."""
    fixed = re.sub(r"(?:\[[^]]*\]|\.|[^()|])(?:[?*]|\{[^}]*\})|\[[^]]*\]\+?|\.", "|", pattern)
    while "(" in fixed:
        fixed = re.sub(r"\(\?:[^()]*\)\??", "|", fixed)
    # nearly every pattern has the word licence, which tells little
    return max(fixed.split("|"), key=lambda part: (part.strip() != "licen", len(part)))


def rules() -> list[Rule]:
    """All patterns: a notice outranks a longer name's part, and an SPDX identifier is certain."""
    out = []
    for label, name, spdx, sentences in LICENCES:
        licensed, identifier = rf"licen[cs]ed under (?:the )?(?:terms of (?:the )?)?{name}", rf"spdx licen[cs]e identifier {spdx}"
        out += [Rule(label, keyword(name), name, 1 + name.count(" ") + 2 * label.count("-"), 0.8),
                Rule(label, keyword(name), licensed, 20 + name.count(" ") + 2 * label.count("-"), 1.0),
                Rule(label, keyword(identifier), identifier, 30 + spdx.count(" "), 1.0)]
        out += [Rule(label, keyword(s), s, 10 + s.count(" "), 0.9) for s in sentences]
    for label, short in SHORT_NAMES:
        granted = rf"(?:licen[cs]ed|released|distributed|published|available) under (?:the )?(?:terms of (?:the )?)?{short}"
        named = keyword(short)
        out += [Rule(label, named, granted, 8, 0.9), Rule(label, named, rf"licen[cs]e(?: is)? {short}", 5, 0.7),
                Rule(label, named, rf"{short} licen[cs]ed?", 6, 0.8)]
    return out


def ordinary() -> list[Rule]:
    """Rules without a label: they outrank the licence names inside their matches and then go themselves."""
    return [Rule("", keyword(p), p, 40, 0.0) for p in ORDINARY]
