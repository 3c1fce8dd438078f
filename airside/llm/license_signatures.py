"""Signatures of licenses and rights notices, ordered from the strongest evidence to the weakest.

Patterns are matched against whole lowercase words joined by single spaces, so "GPL-2.0" becomes ``gpl 2 0``. Each entry
is a (label, keywords, pattern) tuple. Every match must contain one of the keywords, because they are used to prefilter
texts. Within a list, the earlier entry takes precedence when two match the same span.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    """A pattern with the ``label`` and ``score`` of its matches. Unlabeled signatures only suppress other matches."""

    label: str | None
    keywords: list[str]
    pattern: str
    priority: int
    score: float


_LICENSE = "licen[cs]e"
_LICENSE_WORDS = "license licence"
_VERSION = "(?:version |ver |v ?)?"
_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
_OR_LATER = (
    f"(?: of the {_LICENSE})? or (?:at your option )?(?:any )?later(?: version)?"
)
_PUBLIC = f"general public {_LICENSE}"
_CC = "creative commons (?:licen[cs]e )?attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_CC_VERSION = "(?: [1-4] [05])?"
_SPDX = "spdx license identifier"
_OSI = "opensource org licenses?"

# Negations and unrelated uses of the same words.
_FALSE_POSITIVES = [
    (
        None,
        "gpl",
        "not (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:gnu )?gpl",
    ),
    (
        None,
        "gnu",
        f"not (?:licen[cs]ed|released|distributed|covered) (?:under|by) the gnu {_PUBLIC}",
    ),
    (
        None,
        _LICENSE_WORDS,
        f"not (?:licen[cs]ed|released) under (?:the |an? )?(?:mit|bsd|apache) {_LICENSE}",
    ),
    (
        None,
        "commons",
        "not (?:licen[cs]ed|released|covered) (?:under|by) (?:a |the )?creative commons",
    ),
    (None, "domain", "(?:not|no longer|never) (?:yet )?(?:in )?(?:the )?public domain"),
    (None, "gpl", "gpl (?:in)?compatible"),
    (None, "gpl", "(?:in)?compatible with (?:the )?(?:gnu )?gpl"),
    (None, "domain", "public domain names?"),
    (None, "cc", "cc by (?:e ?mail|mail|fax|post|mistake|default)"),
    (None, "bsd", "bsd style (?:sockets|init|options|make)"),
]

# Excerpts from the license texts.
_LICENSE_TEXTS = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy of the software",
    ),
    (
        "ofl-1.1",
        "font",
        "free of charge to any person obtaining a copy of the font software",
    ),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted provided",
    ),
    (
        "0bsd",
        "hereby",
        "with or without fee is hereby granted the software is provided as is",
    ),
    (
        "hpnd",
        "hereby",
        "software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions (?:of source code|in binary form) must (?:retain|reproduce) the above",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the license",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "gpl-3.0",
        "copyleft",
        "the gnu general public license is a free copyleft license",
    ),
    (
        "gpl-2.0",
        "licenses",
        "the licenses for most software are designed to take away your freedom",
    ),
    ("gpl", "gnu", f"you should have received a copy of the gnu {_PUBLIC}"),
    (
        "lgpl",
        "gnu",
        f"you should have received a copy of the gnu (?:lesser|library) {_PUBLIC}",
    ),
    (
        "agpl-3.0",
        "affero",
        f"you should have received a copy of the gnu affero {_PUBLIC}",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "cooperation with the community in the case of network server software",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "fsf-all-permissive",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsf-unlimited",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    (
        "classpath-exception",
        "executable",
        "link this library with independent modules to produce an executable",
    ),
    (
        "mpl-2.0",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public license",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-1.1",
        "mozilla",
        "the contents of this file are subject to the mozilla public license",
    ),
    (
        "cddl",
        "contents",
        "the contents of this file are subject to the terms of the common development",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php software freely available from"),
    (
        "psf",
        "psf",
        "this license agreement is between the python software foundation psf",
    ),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    ("ruby", "ruby", "under the same terms as ruby(?: itself)?"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "beerware",
        "beer",
        "this stuff is worth it you can buy (?:me|us) a beer in return",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("ms-pl", "governs", "this license governs use of the accompanying software"),
    (
        "commons-clause",
        "clause",
        "the software is provided to you by the licensor under the commons clause",
    ),
    (
        "elastic-2.0",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "ogl",
        "licensed",
        "contains public sector information licensed under the open government licen[cs]e",
    ),
]

# Machine-readable SPDX tags and URLs.
_TAGS_AND_LINKS = [
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("postgresql", "spdx", f"{_SPDX} postgresql"),
    (
        "cc-by-nc-nd",
        "creativecommons",
        "creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org (?:publicdomain mark|licenses publicdomain)",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", f"{_OSI} mit"),
    ("bsd-2-clause", "opensource", f"{_OSI} bsd (?:2 clause|license)"),
    ("bsd-3-clause", "opensource", f"{_OSI} bsd 3 clause"),
    ("isc", "opensource", f"{_OSI} isc"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0 txt"),
    ("unlicense", "unlicense", "unlicense org"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl-1.1", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("lppl", "lppl", "latex project org lppl"),
    ("ogl", "nationalarchives", "nationalarchives gov uk doc open government licence"),
]

# Names that identify a specific license version or variant.
_EXACT_NAMES = [
    (
        "gpl-3.0-or-later",
        _LICENSE_WORDS,
        f"(?:gnu )?{_PUBLIC} {_BY_FSF}{_VERSION}3(?: 0)?{_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        _LICENSE_WORDS,
        f"(?:gnu )?{_PUBLIC} {_BY_FSF}{_VERSION}2(?: 0)?{_OR_LATER}",
    ),
    ("gpl-3.0", _LICENSE_WORDS, f"(?:gnu )?{_PUBLIC} {_BY_FSF}{_VERSION}3(?: 0)?"),
    ("gpl-2.0", _LICENSE_WORDS, f"(?:gnu )?{_PUBLIC} {_BY_FSF}{_VERSION}2(?: 0)?"),
    ("gpl-1.0", _LICENSE_WORDS, f"(?:gnu )?{_PUBLIC} {_BY_FSF}version 1(?: 0)?"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu (?:{_PUBLIC}|gpl)"),
    ("gpl-2.0", "gnu", f"version 2 of the gnu (?:{_PUBLIC}|gpl)"),
    (
        "gpl-3.0-or-later",
        "gpl gplv3 gpl3",
        f"(?:gnu )?gpl(?: {_VERSION}|v)?3(?: 0)?{_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        "gpl gplv2 gpl2",
        f"(?:gnu )?gpl(?: {_VERSION}|v)?2(?: 0)?{_OR_LATER}",
    ),
    ("gpl-3.0", "gpl gplv3 gpl3", f"(?:gnu )?gpl(?: {_VERSION}|v)?3(?: 0)?"),
    ("gpl-2.0", "gpl gplv2 gpl2", f"(?:gnu )?gpl(?: {_VERSION}|v)?2(?: 0)?"),
    (
        "lgpl-3.0",
        "lesser",
        f"(?:gnu )?lesser {_PUBLIC} {_BY_FSF}{_VERSION}3(?: 0)?(?:{_OR_LATER})?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser {_PUBLIC} {_BY_FSF}{_VERSION}2 1(?:{_OR_LATER})?",
    ),
    (
        "lgpl-2.0",
        _LICENSE_WORDS,
        f"(?:gnu )?(?:lesser|library) {_PUBLIC} {_BY_FSF}{_VERSION}2(?: 0)?(?:{_OR_LATER})?",
    ),
    ("lgpl-3.0", "lgpl lgplv3 lgpl3", f"(?:gnu )?lgpl(?: {_VERSION}|v)?3(?: 0)?"),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", f"(?:gnu )?lgpl(?: {_VERSION}|v)?2 1"),
    ("lgpl-2.0", "lgpl lgplv2 lgpl2", f"(?:gnu )?lgpl(?: {_VERSION}|v)?2(?: 0)?"),
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero {_PUBLIC} {_BY_FSF}{_VERSION}3(?: 0)?(?:{_OR_LATER})?",
    ),
    ("agpl-3.0", "agpl agplv3 agpl3", f"(?:gnu )?agpl(?: {_VERSION}|v)?3(?: 0)?"),
    (
        "gfdl-1.3",
        "gnu gfdl",
        f"(?:gnu free documentation {_LICENSE}|gfdl) {_VERSION}1 3",
    ),
    (
        "gfdl-1.2",
        "gnu gfdl",
        f"(?:gnu free documentation {_LICENSE}|gfdl) {_VERSION}1 2",
    ),
    ("apache-2.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}2(?: 0)?"),
    ("apache-2.0", "apache", f"apache {_VERSION}2(?: 0)? {_LICENSE}d?"),
    ("apache-2.0", "apache", f"(?:{_LICENSE}|under(?: the)?) apache {_VERSION}2 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("mit-0", "attribution", f"mit no attribution(?: {_LICENSE})?"),
    (
        "mit",
        _LICENSE_WORDS,
        f"under (?:the terms of )?(?:the |an? )?(?:mit|expat) {_LICENSE}",
    ),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE}",
    ),
    ("0bsd", "bsd 0bsd", "0bsd|zero clause bsd|bsd zero clause"),
    ("mpl-2.0", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION}2(?: 0)?"),
    ("mpl-1.1", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION}1 1"),
    ("epl-2.0", "eclipse epl", f"(?:eclipse public {_LICENSE}|epl) {_VERSION}2 0"),
    ("epl-1.0", "eclipse epl", f"(?:eclipse public {_LICENSE}|epl) {_VERSION}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION}1 1"),
    ("cddl-1.0", "cddl", f"cddl {_VERSION}1 0"),
    (
        "eupl-1.2",
        f"eupl {_LICENSE_WORDS}",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION}1 2",
    ),
    (
        "eupl-1.1",
        f"eupl {_LICENSE_WORDS}",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION}1 1",
    ),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION}2 0"),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION}1 0"),
    (
        "afl-3.0",
        f"afl {_LICENSE_WORDS}",
        f"(?:academic free {_LICENSE}|afl) {_VERSION}3 0",
    ),
    (
        "osl-3.0",
        f"osl {_LICENSE_WORDS}",
        f"(?:open software {_LICENSE}|osl) {_VERSION}3 0",
    ),
    ("ecl-2.0", _LICENSE_WORDS, f"educational community {_LICENSE} {_VERSION}2 0"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}(?: {_VERSION}1 0)?"),
    (
        "busl-1.1",
        f"busl {_LICENSE_WORDS}",
        f"(?:business source {_LICENSE}|busl) {_VERSION}1 1",
    ),
    ("elastic-2.0", "elastic elv2", f"elastic {_LICENSE} {_VERSION}2(?: 0)?|elv2"),
    ("ofl-1.1", "font ofl", f"(?:sil )?(?:open font {_LICENSE}|ofl) {_VERSION}1 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("mulanpsl-2.0", "mulan mulanpsl", f"mulan ?psl {_VERSION}2(?: 0)?"),
    (
        "cdla-permissive",
        "permissive",
        "(?:cdla|community data license agreement) permissive",
    ),
    (
        "cdla-sharing",
        "cdla license",
        "(?:cdla|community data license agreement) sharing",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("cc-by-nc-nd", "cc", f"cc by (?:nc nd|nd nc){_CC_VERSION}"),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc", "cc", f"cc by nc{_CC_VERSION}"),
    ("cc-by-nd", "cc", f"cc by nd{_CC_VERSION}"),
    ("cc-by-sa", "cc", f"cc by sa{_CC_VERSION}"),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{_LICENSE}d?)"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by", "commons", _CC),
    (
        "cc0-1.0",
        "cc0 commons",
        "cc0(?: 1 0)?(?: universal)?|creative commons (?:zero|cc0)",
    ),
    (
        "cc-by-nc-nd",
        "namensnennung",
        "namensnennung nicht ?kommerziell keine bearbeitung(?:en)?",
    ),
    (
        "cc-by-nc-sa",
        "namensnennung",
        "namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    ("cc-by-nd", "namensnennung", "namensnennung keine bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc-nd",
        "commerciale",
        "(?:attribution|paternité) pas d[ ’]utilisation commerciale pas de modification",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(?:attribution|paternité) pas d[ ’]utilisation commerciale",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:attribution|paternité) partage (?:dans les mêmes conditions|à l[ ’]identique)",
    ),
    (
        "cc-by-nc-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial compartir ?igual",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    ("dl-de-by", "datenlizenz", "datenlizenz deutschland (?:– )?namensnennung"),
    ("dl-de-zero", "datenlizenz", "datenlizenz deutschland (?:– )?zero"),
]

# Names of licenses or license families, and rights reservations.
_NAMES = [
    ("agpl", "affero", f"(?:gnu )?affero (?:{_PUBLIC}|gpl)"),
    ("lgpl", f"gpl {_LICENSE_WORDS}", f"(?:gnu )?(?:lesser|library) (?:{_PUBLIC}|gpl)"),
    ("gpl", "gnu", f"gnu (?:(?:general )?public {_LICENSE}|gpl)"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    ("gfdl", "gnu gfdl", f"gnu free documentation {_LICENSE}|gnu fdl|gfdl"),
    (
        "apache",
        "apache",
        f"apache (?:software )?{_LICENSE}d?|apache lizenz|licencia apache",
    ),
    (
        "mit",
        f"{_LICENSE_WORDS} licensed licenced",
        f"(?:mit|expat) (?:style )?{_LICENSE}d?",
    ),
    ("mit", f"{_LICENSE_WORDS} licencia", f"(?:{_LICENSE}|licencia) mit"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl", _LICENSE_WORDS, f"common public {_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("cddl", _LICENSE_WORDS, f"common development and distribution {_LICENSE}"),
    ("eupl", f"eupl {_LICENSE_WORDS}", f"european union public {_LICENSE}|eupl"),
    ("cecill", "cecill", "cecill"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("qpl", _LICENSE_WORDS, f"q public {_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("nosa", "nasa", "nasa open source agreement"),
    ("afl", _LICENSE_WORDS, f"academic free {_LICENSE}"),
    ("osl", _LICENSE_WORDS, f"open software {_LICENSE}"),
    (
        "artistic",
        "artistic",
        f"(?:perl|under the(?: terms of the)?) artistic {_LICENSE}",
    ),
    ("psf", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document |notice and )?{_LICENSE}",
    ),
    ("lppl", "latex lppl", f"latex project public {_LICENSE}|lppl"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("sspl", f"sspl {_LICENSE_WORDS}", f"server side public {_LICENSE}|sspl"),
    ("busl", _LICENSE_WORDS, f"business source {_LICENSE}"),
    ("commons-clause", "clause", f"commons clause {_LICENSE} condition"),
    (
        "openrail",
        "openrail rail",
        f"(?:creativeml |bigscience )?open ?rail (?:m|{_LICENSE})",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "the unlicense"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    ("odbl", f"odbl {_LICENSE_WORDS}", f"open database {_LICENSE}|odbl"),
    ("odc-by", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("ogl", _LICENSE_WORDS, f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte(?: etalab)?"),
    ("free-art", _LICENSE_WORDS, f"free art {_LICENSE}|licence art libre"),
    ("open-publication", _LICENSE_WORDS, f"open publication {_LICENSE}"),
    ("open-game", _LICENSE_WORDS, f"open gam(?:e|ing) {_LICENSE}"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|text|image|software) is (?:in the )?public domain",
    ),
    ("public-domain", "domain", "public domain (?:mark|dedication)"),
    (
        "us-government-work",
        "government",
        "is a work of the (?:u s|united states)(?: federal)? government",
    ),
    ("crown-copyright", "crown", "crown copyright"),
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    (
        "all-rights-reserved",
        "vorbehalten",
        "alle rechte (?:sind |bleiben )?vorbehalten",
    ),
    (
        "all-rights-reserved",
        "droits",
        "tous (?:les )?droits (?:sont )?r[éÉe]serv[éÉe]s",
    ),
    (
        "all-rights-reserved",
        "reservados",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "reservados", "todos os direitos reservados"),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "no-reproduction",
        "reproduced",
        "no part of this (?:book|publication|document|work|website) may be reproduced",
    ),
    (
        "no-reproduction",
        "redistributed",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-reproduction",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction)(?: [^ ]+){1,9} prohibited",
    ),
    (
        "no-ai-training",
        "train",
        "(?:may|must) not be used to train (?:ai|artificial intelligence|machine learning)",
    ),
    (
        "no-ai-training",
        "mining",
        "including (?:those |rights )?for text and data mining",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("eula", _LICENSE_WORDS, f"end user {_LICENSE} agreement"),
]

# Weak indicators of terms of use.
_HINTS = [
    ("agpl", "agpl", "agpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "gpl", "gpl"),
    ("cddl", "cddl", "cddl"),
    ("cc-by", "cc", "cc by"),
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("bsd", "bsd", "bsd style"),
    ("copyleft", "copyleft", "copyleft"),
    (
        "public-domain",
        "domain gemeinfrei domaine dominio",
        "public domain|gemeinfrei|domaine public|dominio público",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal )?{_NC} (?:use|purposes) only",
    ),
    ("personal-use", "personal", "for (?:your )?personal use only"),
    ("copyright-notice", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright-notice", "©", "© (?:19|20)[0-9]{2}"),
    (
        "used-with-permission",
        "permission",
        "(?:reprinted|reproduced|used) (?:with|by) (?:kind )?permission",
    ),
]

# (entries, match score) pairs in descending order of priority.
_TIERS = [
    (_FALSE_POSITIVES, 0.0),
    (_LICENSE_TEXTS, 1.0),
    (_TAGS_AND_LINKS, 0.95),
    (_EXACT_NAMES, 0.9),
    (_NAMES, 0.7),
    (_HINTS, 0.4),
]

SIGNATURES = tuple(
    Signature(label, keywords.split(), pattern, len(_TIERS) - tier, score)
    for tier, (entries, score) in enumerate(_TIERS)
    for label, keywords, pattern in entries
)
