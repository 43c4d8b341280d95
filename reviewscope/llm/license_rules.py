"""Signature rules for detecting licence statements, grouped in descending order of priority.

Patterns match whole words in text normalised to lower-case words separated by single spaces, so "CC BY-NC 4.0"
becomes ``cc by nc 4 0``. A rule runs only on texts that contain its keyword, so the keyword must appear as a word
in every match and should be rare.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A detection rule. Unlabelled rules only suppress overlapping matches; ``base`` matches count even if suppressed."""

    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float
    base: bool = False


_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_GNU = "(?:gnu )?"
_SPDX_TAG = "spdx license identifier"
_VERSION_RANGE = "(?: only| or later)?"
_CC_URL = "creativecommons org licenses"
_CC = "creative commons attribution"
_CC_VERSION = f"(?: {_VERSION_PREFIX}[1-4] [05])?"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_FSF = "as published by the free software foundation (?:either )?version"
_KNOWN_LICENSE = "(?:the |a |an )?(?:mit|apache|bsd|mozilla|gnu|[al]?gpl(?:v[23])?|general public|cc|creative commons)"

# Statements that a licence does not apply.
NEGATIONS = [
    (None, "licensed", f"(?:not|never|no longer) licensed under {_KNOWN_LICENSE}"),
    (None, "released", f"(?:not|never|no longer) released under {_KNOWN_LICENSE}"),
    (
        None,
        "distributed",
        f"(?:not|never|no longer) distributed under {_KNOWN_LICENSE}",
    ),
    (None, "covered", f"(?:not|never|no longer) covered by {_KNOWN_LICENSE}"),
    (None, "incompatible", f"incompatible with {_KNOWN_LICENSE}"),
    (None, "compatible", f"compatible with {_KNOWN_LICENSE}"),
    (None, "domain", "(?:not|never|no longer) (?:yet )?(?:in the )?public domain"),
]

# SPDX tags and licence URLs.
SPDX_IDENTIFIERS = [
    ("mit-0", "spdx", f"{_SPDX_TAG} mit 0"),
    ("mit", "spdx", f"{_SPDX_TAG} mit"),
    ("apache-2.0", "spdx", f"{_SPDX_TAG} apache 2 0"),
    ("apache-1.1", "spdx", f"{_SPDX_TAG} apache 1 1"),
    ("gpl-3.0", "spdx", f"{_SPDX_TAG} gpl 3 0{_VERSION_RANGE}"),
    ("gpl-2.0", "spdx", f"{_SPDX_TAG} gpl 2 0{_VERSION_RANGE}"),
    ("lgpl-3.0", "spdx", f"{_SPDX_TAG} lgpl 3 0{_VERSION_RANGE}"),
    ("lgpl-2.1", "spdx", f"{_SPDX_TAG} lgpl 2 1{_VERSION_RANGE}"),
    ("lgpl-2.0", "spdx", f"{_SPDX_TAG} lgpl 2 0{_VERSION_RANGE}"),
    ("agpl-3.0", "spdx", f"{_SPDX_TAG} agpl 3 0{_VERSION_RANGE}"),
    ("gfdl", "spdx", f"{_SPDX_TAG} gfdl 1 [123]{_VERSION_RANGE}"),
    ("bsd-4-clause", "spdx", f"{_SPDX_TAG} bsd 4 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX_TAG} bsd 3 clause"),
    ("bsd-2-clause", "spdx", f"{_SPDX_TAG} bsd 2 clause"),
    ("0bsd", "spdx", f"{_SPDX_TAG} 0bsd"),
    ("isc", "spdx", f"{_SPDX_TAG} isc"),
    ("mpl-2.0", "spdx", f"{_SPDX_TAG} mpl 2 0"),
    ("epl-2.0", "spdx", f"{_SPDX_TAG} epl 2 0"),
    ("epl-1.0", "spdx", f"{_SPDX_TAG} epl 1 0"),
    ("cddl", "spdx", f"{_SPDX_TAG} cddl 1 [01]"),
    ("eupl", "spdx", f"{_SPDX_TAG} eupl 1 [012]"),
    ("boost", "spdx", f"{_SPDX_TAG} bsl 1 0"),
    ("busl", "spdx", f"{_SPDX_TAG} busl 1 1"),
    ("zlib", "spdx", f"{_SPDX_TAG} zlib"),
    ("artistic", "spdx", f"{_SPDX_TAG} artistic [12] 0"),
    ("unlicense", "spdx", f"{_SPDX_TAG} unlicense"),
    ("cc0", "spdx", f"{_SPDX_TAG} cc0 1 0"),
    ("ofl", "spdx", f"{_SPDX_TAG} ofl 1 [01]"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by nc nd{_CC_VERSION}"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa{_CC_VERSION}"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc{_CC_VERSION}"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd{_CC_VERSION}"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa{_CC_VERSION}"),
    ("cc-by", "creativecommons", f"{_CC_URL} by{_CC_VERSION}"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-2.0", "opensource", "opensource org licenses? apache 2 0"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd (?:2 clause|license)"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("lgpl", "gnu", "gnu org (?:licenses|copyleft) (?:old licenses )?(?:lgpl|lesser)"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("boost", "boost", "boost org license 1 0 txt"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl", "sil", "scripts sil org ofl"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ogl", "nationalarchives", "nationalarchives gov uk doc open government licence"),
    ("lppl", "lppl", "latex project org lppl"),
]

# Distinctive phrases that identify a licence text when its name is missing.
LICENSE_TEXTS = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "portions",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "ofl",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of the font",
    ),
    (
        "boost",
        "hereby",
        "permission is hereby granted free of charge to any person or organi[sz]ation",
    ),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "hpnd",
        "hereby",
        "its documentation for any purpose (?:and without fee )?is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "mentioning",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2.0",
        "compliance",
        f"you may not use this file except in compliance with the {_LICENSE}",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    (
        "artistic",
        "perl",
        "under the same terms as (?:the )?perl (?:5 )?(?:programming language system )?itself",
    ),
    (
        "fsf-all-permissive",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("cc0", "waived", "waived all copyright and related or neighbou?ring rights"),
    (
        "public-domain",
        "disclaims",
        "the author disclaims copyright to this (?:source code|work)",
    ),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    ("commons-clause", "commons", f"commons clause {_LICENSE} condition"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
]

# Licence names with a version or variant.
VERSIONED_NAMES = [
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:under(?: the)?|{_LICENSE}) apache {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "agpl-3.0",
        "affero",
        f"{_GNU}affero general public {_LICENSE} (?:agpl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3.0", "affero", f"{_GNU}affero general public {_LICENSE} {_FSF} 3"),
    ("agpl-3.0", "agpl", f"{_GNU}agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", f"{_GNU}agplv3"),
    (
        "lgpl-3.0",
        "lesser",
        f"{_GNU}lesser general public {_LICENSE} (?:lgpl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("lgpl-3.0", "lesser", f"{_GNU}lesser general public {_LICENSE} {_FSF} 3"),
    ("lgpl-3.0", "lgpl", f"{_GNU}lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", f"{_GNU}lgplv3"),
    (
        "lgpl-2.1",
        "lesser",
        f"{_GNU}lesser general public {_LICENSE} (?:lgpl )?{_VERSION_PREFIX}2(?: [01])?",
    ),
    ("lgpl-2.1", "lesser", f"{_GNU}lesser general public {_LICENSE} {_FSF} 2(?: 1)?"),
    ("lgpl-2.1", "lgpl", f"{_GNU}lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", f"{_GNU}lgplv2(?: 1)?"),
    (
        "lgpl-2.0",
        "gnu",
        f"gnu library general public {_LICENSE}(?: (?:{_FSF} |{_VERSION_PREFIX})2(?: 0)?)?",
    ),
    (
        "gpl-3.0",
        "general",
        f"{_GNU}general public {_LICENSE} (?:gpl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("gpl-3.0", "foundation", f"{_GNU}general public {_LICENSE} {_FSF} 3"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu general public {_LICENSE}"),
    ("gpl-3.0", "gpl", f"{_GNU}gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gplv3", f"{_GNU}gplv3"),
    ("gpl-3.0", "gpl3", f"{_GNU}gpl3"),
    (
        "gpl-2.0",
        "general",
        f"{_GNU}general public {_LICENSE} (?:gpl )?{_VERSION_PREFIX}2(?: 0)?",
    ),
    ("gpl-2.0", "foundation", f"{_GNU}general public {_LICENSE} {_FSF} 2"),
    ("gpl-2.0", "gnu", f"version 2 of the gnu general public {_LICENSE}"),
    ("gpl-2.0", "gpl", f"{_GNU}gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gplv2", f"{_GNU}gplv2"),
    ("gpl-2.0", "gpl2", f"{_GNU}gpl2"),
    ("mit-0", "mit", f"mit (?:no attribution|0) {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-4-clause", "bsd", f"(?:original|old) bsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {_LICENSE}"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "bsd", f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("0bsd", "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
    (
        "mpl-2.0",
        "mozilla",
        f"mozilla public {_LICENSE} (?:mpl )?{_VERSION_PREFIX}2(?: 0)?",
    ),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} (?:mpl )?{_VERSION_PREFIX}1 1"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    (
        "epl-2.0",
        "eclipse",
        f"eclipse public {_LICENSE} (?:epl )?{_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "epl-1.0",
        "eclipse",
        f"eclipse public {_LICENSE} (?:epl )?{_VERSION_PREFIX}1(?: 0)?",
    ),
    ("cc-by-nc-nd", "cc", f"cc by nc nd{_CC_VERSION}"),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc", "cc", f"cc by nc{_CC_VERSION}"),
    ("cc-by-nd", "cc", f"cc by nd{_CC_VERSION}"),
    ("cc-by-sa", "cc", f"cc by sa{_CC_VERSION}"),
    ("cc-by", "cc", f"cc by (?:{_VERSION_PREFIX}[1-4] [05]|{_LICENSE}d?)"),
    ("cc-by", "cc", "under (?:a |the )?cc by(?! n[cd] | sa )"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}{_CC_VERSION}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}{_CC_VERSION}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}{_CC_VERSION}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}{_CC_VERSION}"),
    ("cc-by-sa", "commons", f"{_CC} {_SA}{_CC_VERSION}"),
    (
        "cc-by-nc",
        "commerciale",
        "(?:creative commons )?attribution pas d(?: |’)utilisation commerciale",
    ),
    (
        "cc-by-nd",
        "attribution",
        "(?:creative commons )?attribution pas de modification",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    ("cc-by", "commons", f"{_CC}{_CC_VERSION}"),
    (
        "cc-by-nc",
        "namensnennung",
        "namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    ("cc-by-nd", "namensnennung", "namensnennung keine bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by", "namensnennung", "namensnennung [1-4] [05]"),
    ("cc-by-nc", "atribución", "atribución no ?comercial"),
    ("cc-by-nd", "atribución", "atribución sin ?(?:obras? )?derivadas?"),
    ("cc-by-sa", "atribución", "atribución compartir ?igual"),
    ("cc-by", "atribución", "atribución [1-4] [05]"),
    (
        "cc0",
        "cc0",
        "(?:creative commons )?cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?",
    ),
    ("cc0", "commons", f"creative commons (?:cc )?zero{_CC_VERSION}"),
]

# The three most common licence names. Their match positions are also reported separately from other rules.
BASE_PHRASES = [
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "license", "general public license"),
]

# Licence names without a version.
LICENSE_NAMES = [
    ("mit", "mit", f"mit (?:x11 |style )?{_LICENSE}d?"),
    ("mit", "mit", "(?:licen[sc]ed|released|distributed|available) under (?:the )?mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}d?"),
    ("agpl", "affero", f"{_GNU}affero (?:general public {_LICENSE}|gpl)"),
    ("lgpl", "lesser", f"{_GNU}lesser (?:(?:general )?public {_LICENSE}|gpl)"),
    ("gpl", "gnu", f"gnu (?:(?:general )?public {_LICENSE}|gpl)"),
    ("gpl", "licence", "general public licence"),
    ("gfdl", "documentation", f"{_GNU}free documentation {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cpl", "license", "common public license"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("eupl", "union", f"european union public {_LICENSE}"),
    ("cecill", "cecill", f"cecill(?: [bc])? {_LICENSE}|{_LICENSE} cecill"),
    ("boost", "boost", f"boost software {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    (
        "artistic",
        "artistic",
        f"(?:perl|clarified) artistic {_LICENSE}|artistic {_LICENSE} {_VERSION_PREFIX}[12] 0",
    ),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "license", "open software license"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("psf", "python", f"python software foundation {_LICENSE}"),
    ("php", "php", f"the php {_LICENSE}"),
    ("ruby", "ruby", f"the ruby {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: notice and| and document)? {_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("mulan", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("blue-oak", "oak", f"blue oak model {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("beerware", "beer", f"beer ware {_LICENSE}"),
    ("sspl", "server", f"server side public {_LICENSE}"),
    ("busl", "license", "business source license"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    (
        "polyform",
        "polyform",
        "polyform (?:noncommercial|shield|strict|perimeter|small business|free trial)",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "rail", f"open rail(?: [ms])? {_LICENSE}"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    ("cdla", "agreement", f"community data {_LICENSE} agreement"),
    ("ogl", "licence", "open government licence"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "license", "free art license"),
    ("free-art", "libre", "licence art libre"),
    ("open-publication", "publication", f"open publication {_LICENSE}"),
    ("open-game", "license", "open gam(?:e|ing) license"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("gutenberg", "gutenberg", f"project gutenberg (?:tm )?{_LICENSE}"),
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
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
]

# Rights reservations and standalone abbreviations.
HINTS = [
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous (?:les )?droits r[eéÉ]serv[eéÉ]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "wszelkie", "wszelkie prawa zastrze[zżŻ]one"),
    ("no-redistribution", "reproduced", "no part of this [a-z]+ may be reproduced"),
    (
        "no-redistribution",
        "reproduced",
        "may not be (?:copied (?:or )?)?reproduced (?:[a-z]+ ){0,12}permission",
    ),
    ("no-redistribution", "redistributed", "may not be (?:[a-z]+ ){0,4}redistributed"),
    (
        "no-redistribution",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction) (?:[a-z]+ ){0,8}prohibited",
    ),
    (
        "non-commercial",
        "commercial",
        "for (?:personal (?:and )?)?non commercial (?:use|purposes) only",
    ),
    ("non-commercial", "commercial", "not for commercial use"),
    (
        "no-text-mining",
        "mining",
        "rights (?:for|of|to) text and data mining (?:[a-z]+ ){0,8}reserved",
    ),
    (
        "creative-commons",
        "commons",
        f"creative commons (?:{_LICENSE}d?|lizenz)|(?:licence|licencia) creative commons",
    ),
    ("creative-commons", "reserved", "some rights reserved"),
    ("agpl", "agpl", "agpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "gpl", f"gpl {_LICENSE}d?|(?:under(?: the)?|{_LICENSE}) gpl"),
    ("mit", "mit", f"{_LICENSE} mit"),
    ("bsd", "bsd", f"{_LICENSE} bsd"),
    ("gfdl", "gfdl", "gfdl"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("odbl", "odbl", "odbl"),
    ("sspl", "sspl", "sspl"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("openrail", "openrail", "openrail"),
]

RULES = (
    *(LicenseRule(*entry, priority=5, confidence=0.0) for entry in NEGATIONS),
    *(LicenseRule(*entry, priority=4, confidence=1.0) for entry in SPDX_IDENTIFIERS),
    *(LicenseRule(*entry, priority=3, confidence=0.95) for entry in LICENSE_TEXTS),
    *(LicenseRule(*entry, priority=3, confidence=0.9) for entry in VERSIONED_NAMES),
    *(
        LicenseRule(*entry, priority=2, confidence=0.8, base=True)
        for entry in BASE_PHRASES
    ),
    *(LicenseRule(*entry, priority=2, confidence=0.8) for entry in LICENSE_NAMES),
    *(LicenseRule(*entry, priority=1, confidence=0.6) for entry in HINTS),
)
