"""Rules for detecting licenses and rights notices.

Patterns are regular expressions over normalized text: lowercase words joined by single spaces,
without punctuation. For example, "CC BY-NC 4.0" becomes ``cc by nc 4 0``. Patterns match whole
words only. ``_`` matches any single word, and ``V`` matches an optional "version" before a number.
Each line of a rule table has the form ``label: pattern``. The word in angle brackets is the rule's
keyword: every match must contain it, and the rule is skipped for texts that lack it.
"""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A detection rule. Overlaps are resolved by highest ``confidence``, then by rule order."""

    label: str
    keyword: str
    pattern: str
    confidence: float


def parse_rules(table: str, confidence: float) -> list[Rule]:
    """Parse a rule table, expanding ``<a|b>`` into one rule per keyword."""
    rules = []
    for line in filter(None, map(str.strip, table.splitlines())):
        match = re.fullmatch(r"([\w.+-]+): (.*)<(.+)>(.*)", line)
        if match is None:
            raise ValueError(f"a rule needs a label and one <keyword>: {line}")
        label, prefix, keywords, suffix = match.groups()
        rules += [
            Rule(label, kw, prefix + kw + suffix, confidence)
            for kw in keywords.split("|")
        ]
    return rules


# Phrases that are always reported, even when a more specific rule also matches.
BASE_PHRASES = """
cc-by: <cc> by
gpl: general public <license>
reserved: all rights <reserved>
"""

# Sentences from the body or the standard header of a license.
_LICENSE_TEXT_PATTERNS = """
mit: permission is <hereby> granted free of charge to any person obtaining a copy of this software
mit: to deal in the software without <restriction> including without limitation the rights
mit: shall be included in all copies or <substantial> portions of the software
x11: the name of the x <consortium> shall not be used in advertising
ncsa: to deal with the software without <restriction>
isc: with or without fee is <hereby> granted provided that the above copyright notice
0bsd: with or without fee is <hereby> granted the software is provided as is
hpnd: documentation for any purpose and without fee is <hereby> granted
bsd: <redistribution> and use in source and binary forms with or without modification
bsd: <redistributions> of source code must retain the above copyright notice
bsd: <redistributions> in binary form must reproduce the above copyright notice
bsd-3-clause: neither the name of (_ ){1,12}may be used to <endorse> or promote products
bsd-3-clause-clear: no express or implied licenses to any party s <patent> rights are granted
bsd-4-clause: all <advertising> materials mentioning features or use of this software
apache-2.0: <apache> license V2 0 the license you may not use this file except in compliance
apache-2.0: licensed to the <apache> software foundation asf under one or more contributor
apache-2.0: terms and conditions for use <reproduction> and distribution 1 definitions
apache-1.1: this product includes software developed by the <apache> software foundation
gpl-2.0-or-later: free software <foundation> either version 2 of the license or at your option
gpl-3.0: <gnu> general public license is a free copyleft license for software
gpl-2.0: <gnu> general public license is intended to guarantee your freedom to share
lgpl-2.1-or-later: free software <foundation> either version 2 1 of the license or at your option
lgpl: this library is free software you can <redistribute> it and or modify it
agpl-3.0: specifically designed to ensure <cooperation> with the community in the case of network
gfdl: with no <invariant> sections no front cover texts and no back cover texts
gfdl: permission is <granted> to copy distribute and or modify this document
fsfap: are permitted in any medium without <royalty> provided the copyright notice
fsful: the free software foundation gives <unlimited> permission to copy
mpl-2.0: if a copy of the <mpl> was not distributed with this file
mpl-2.0-no-copyleft-exception: this source code form is <incompatible> with secondary licenses
bsl-1.0: to any person or <organization> obtaining a copy of the software and accompanying
zlib: the origin of this software must not be <misrepresented>
zlib: altered source versions must be <plainly> marked as such
unlicense: this is free and <unencumbered> software released into the public domain
unlicense: anyone is free to copy modify publish use <compile> sell or distribute this software
cc0-1.0: has <waived> all copyright and related or neighbou?ring rights
cc0-1.0: has <dedicated> the work to the public domain by waiving all
beerware: you can buy me a <beer> in return
json: the software shall be used for good not <evil>
postgresql: without fee and without a written agreement is <hereby> granted
blessing: in place of a legal notice here is a <blessing>
ofl-1.1: neither the <font> software nor any of its individual components
artistic-1.0-perl: under the same terms as <perl> itself
ruby: under the same (terms|licen[sc]e) as <ruby>( itself)?
php-3.01: this product includes <php> software freely available
openssl: this product includes software developed by the <openssl> project
fair: usage of the works is permitted provided that this <instrument> is retained
busl-1.1: the <licensor> may make an additional use grant
elastic-2.0: you may not provide the software to third parties as a <hosted> or managed service
commons-clause: the license does not grant to you the right to <sell> the software
ogl-uk: contains public <sector> information licensed under
"""

# URLs where licenses are published.
_URL_PATTERNS = """
cc0-1.0: <creativecommons> org publicdomain zero( 1 0)?
public-domain: <creativecommons> org (publicdomain mark|licenses publicdomain)
apache-2.0: <apache> org licenses license 2 0
apache-1.1: <apache> org licenses license 1 1
gpl: <gnu> org (licenses|copyleft) gpl
gpl-3.0: <gnu> org licenses gpl 3 0
gpl-2.0: <gnu> org licenses (old licenses )?gpl 2 0
lgpl: <gnu> org (licenses lgpl|copyleft lesser)
agpl-3.0: <gnu> org licenses agpl
gfdl: <gnu> org (licenses|copyleft) fdl
mit: <opensource> org licenses? mit
isc: <opensource> org licenses? isc
bsd: <opensource> org licenses bsd license
mpl-2.0: <mozilla> org (_ _ )?mpl 2 0
epl-1.0: <eclipse> org legal epl v10
epl-2.0: <eclipse> org legal epl (2 0|v20)
bsl-1.0: <boost> org license 1 0
unlicense: <unlicense> org
ofl-1.1: scripts sil org <ofl>
odbl-1.0: <opendatacommons> org licenses odbl
odc-by-1.0: <opendatacommons> org licenses by
pddl-1.0: <opendatacommons> org licenses pddl
ogl-uk: <nationalarchives> gov uk doc open government licence
dl-de-by-2.0: <govdata> de dl de by 2 0
lppl: latex project org <lppl>
"""

# Licenses referenced by name.
_NAME_PATTERNS = """
mit: <mit> (style |x11 )?licen[sc]ed?
mit: (licen[sc]ed?|licencia|lizenz|identifier|under)( the)? <mit>
mit: <expat> licen[sc]e
mit-0: <mit> (0 licen[sc]e|no attribution)
x11: <x11> licen[sc]e
isc: <isc> licen[sc]ed?
0bsd: (zero clause bsd|bsd zero clause) <license|licence>
bsd: <bsd> (style )?licen[sc]ed?
bsd-2-clause: <bsd> (2|two) clause( simplified)?( licen[sc]e)?
bsd-2-clause: (simplified|2 clause|two clause) <bsd>( licen[sc]e)?
bsd-2-clause: <freebsd> licen[sc]e
bsd-3-clause: <bsd> (3|three) clause( new or revised)?( licen[sc]e)?
bsd-3-clause: (new|modified|revised|3 clause|three clause) <bsd>( licen[sc]e)?
bsd-4-clause: <bsd> (4|four) clause( licen[sc]e)?
bsd-4-clause: (original|old|4 clause|four clause) <bsd> licen[sc]e
bsd-3-clause-clear: clear <bsd> licen[sc]e
ncsa: (university of illinois )?<ncsa> open source licen[sc]e
zlib: <zlib> (libpng )?licen[sc]e
libpng: <png> reference library licen[sc]e
bsl-1.0: <boost> software licen[sc]e( V1 0)?
psf-2.0: <python> software foundation licen[sc]e
psf-2.0: <psf> licen[sc]e( agreement)?
php-3.01: <php> licen[sc]e( V3 01)?
postgresql: <postgresql> licen[sc]e
openssl: <openssl> licen[sc]e
oldap-2.8: <openldap> public licen[sc]e
ruby: <ruby> licen[sc]e
vim: <vim> licen[sc]e
curl: <curl> licen[sc]e
icu: <icu> licen[sc]e
unicode: <unicode> (inc )?licen[sc]e( agreement)?
w3c: <w3c> (software|document)( notice and| and document)? licen[sc]e
upl-1.0: universal <permissive> licen[sc]e
blueoak-1.0.0: blue <oak> model licen[sc]e
mulanpsl-2.0: <mulan> (permissive software licen[sc]e|psl)
ms-pl: <microsoft> (public|permissive) licen[sc]e
ms-rl: <microsoft> reciprocal licen[sc]e
cpl-1.0: <common> public licen[sc]e
cpal-1.0: common public <attribution> licen[sc]e
ipl-1.0: <ibm> public licen[sc]e
npl: <netscape> public licen[sc]e
spl-1.0: <sun> public licen[sc]e
qpl-1.0: q public <license|licence>
nasa-1.3: <nasa> open source agreement
rpl-1.5: <reciprocal> public licen[sc]e
sleepycat: <sleepycat> (public )?licen[sc]e
erlpl-1.1: <erlang> public licen[sc]e
cpol-1.02: code project open <license|licence>
beerware: <beer> ware licen[sc]e
hippocratic: <hippocratic> licen[sc]e
sspl-1.0: <server> side public licen[sc]e
busl-1.1: <business> source licen[sc]e
elastic-2.0: <elastic> licen[sc]e( V2( 0)?)?
fsl-1.1: <functional> source licen[sc]e
commons-clause: <commons> clause
polyform-noncommercial: <polyform> non ?commercial
polyform-small-business: <polyform> small business
polyform-shield: <polyform> shield
openrail: responsible ai <license|licence>
odbl-1.0: open <database> licen[sc]e
odc-by-1.0: open data <commons> attribution licen[sc]e
pddl-1.0: public domain <dedication> (and )?licen[sc]e
cdla-permissive: (community data license agreement|cdla) <permissive>
cdla-sharing: (community data license agreement|cdla) <sharing>
c-uda-1.0: <computational> use of data agreement
o-uda-1.0: open use of data <agreement>
ogl-uk: open <government> licen[sc]e
ogl-canada: open <government> licen[sc]e canada
opl-uk: open <parliament> licen[sc]e
nlod: <norwegian> licen[sc]e for open government data
etalab-2.0: licence <ouverte>
dl-de-by-2.0: <datenlizenz> deutschland namensnennung
dl-de-zero-2.0: <datenlizenz> deutschland zero
lal: licence art <libre>
lal: free art <license|licence>
opubl-1.0: open <publication> licen[sc]e
open-game: open (game|gaming) <license|licence>
cc0-1.0: creative <commons> (zero|cc0|public domain dedication)
gpl: licence <publique> g[ée]n[ée]rale( gnu)?
gpl: <licencia> p[úu]blica general( de gnu)?
"""

# Versioned license families as (label, name pattern, versions).
_FAMILIES = (
    ("apache", "<apache> (software )?licen[sc]e", "1.0 1.1 2.0"),
    ("gpl", "(gnu )?<general> public licen[sc]e", "1.0 2.0 3.0"),
    ("gpl", "(gnu )?<gpl>", "1.0 2.0 3.0"),
    ("lgpl", "(gnu )?(lesser|library) <general> public licen[sc]e", "2.0 2.1 3.0"),
    ("lgpl", "(gnu )?<lgpl>", "2.0 2.1 3.0"),
    ("agpl", "(gnu )?<affero> (general public licen[sc]e|gpl)", "1.0 3.0"),
    ("agpl", "(gnu )?<agpl>", "1.0 3.0"),
    ("gfdl", "(gnu )?free <documentation> licen[sc]e", "1.1 1.2 1.3"),
    ("gfdl", "<gfdl>", "1.1 1.2 1.3"),
    ("mpl", "<mozilla> public licen[sc]e", "1.0 1.1 2.0"),
    ("epl", "<eclipse> public licen[sc]e", "1.0 2.0"),
    ("eupl", "<european> union public licen[sc]e", "1.1 1.2"),
    ("eupl", "<eupl>", "1.1 1.2"),
    ("cddl", "common development and <distribution> licen[sc]e", "1.0 1.1"),
    ("cddl", "<cddl>", "1.0 1.1"),
    ("artistic", "<artistic> licen[sc]e", "1.0 2.0"),
    ("afl", "<academic> free licen[sc]e", "2.1 3.0"),
    ("osl", "open <software> licen[sc]e", "2.1 3.0"),
    ("ecl", "<educational> community licen[sc]e", "1.0 2.0"),
    ("apsl", "<apple> public source licen[sc]e", "1.2 2.0"),
    ("zpl", "<zope> public licen[sc]e", "2.0 2.1"),
    ("lppl", "<latex> project public licen[sc]e", "1.2 1.3c"),
    ("ofl", "(sil )?open <font> licen[sc]e", "1.0 1.1"),
    ("cecill", "<cecill>( licen[sc]e)?", "2.0 2.1"),
)

# Optional Creative Commons attribution license terms, mapped from abbreviation to full pattern.
_CC_TERMS = {"nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(ative)?s?"}
_CC_VARIANTS = ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))
_CC_VERSIONS = "1.0 2.0 2.5 3.0 4.0"

# Abbreviations, which are more ambiguous than full names.
_ABBREVIATIONS = """
apache-2.0: <apache|asl> V2 0
apache-2.0: <alv2>
gpl-2.0: <gplv2|gpl2>
gpl-3.0: <gplv3|gpl3>
gpl-2.0-or-later: <gpl> V2( 0)? or (any )?later
gpl-3.0-or-later: <gpl> V3( 0)? or (any )?later
lgpl-2.1: <lgplv2> 1
lgpl-3.0: <lgplv3|lgpl3>
agpl-3.0: <agplv3|agpl3>
mpl-1.1: <mpl> V1 1
mpl-2.0: <mpl> V2( 0)?
epl-1.0: <epl> V1 0
epl-2.0: <epl> V2 0
ofl-1.1: <ofl> V1 1
bsl-1.0: <bsl> V1 0
busl-1.1: <busl>( V1 1)?
sspl-1.0: <sspl>
0bsd: <0bsd>
cc0-1.0: <cc0>( 1 0)?( universal)?
odbl-1.0: <odbl>
odc-by-1.0: <odc> by
unlicense: (the|identifier) <unlicense>
wtfpl: <wtfpl>
beerware: <beerware>
openrail: <openrail>
cecill-b: <cecill> b
cecill-c: <cecill> c
"""

# Rights claims and waivers that do not name a license.
_NOTICES = """
reserved: alle rechte <vorbehalten>
reserved: tous <droits> (de reproduction )?r[ée]serv[ée]s
reserved: todos los derechos <reservados>
reserved: <reservados> todos los derechos
reserved: todos os direitos <reservados>
reserved: tutti i diritti (sono )?<riservati>
reserved: alle rechten <voorbehouden>
reserved: wszelkie prawa <zastrzeżone>
reserved: alla rättigheter <förbehållna>
reserved: все права <защищены>
some-rights-reserved: some rights <reserved>
copyright: <copyright> ([c©] )?(19|20)[0-9][0-9]
copyright: <©> (19|20)[0-9][0-9]
copyright: protected by (_ ){0,3}<copyright>
copyright: <urheberrechtlich> geschützt
crown-copyright: crown <copyright>
public-domain: (released|placed|dedicated|is|are) (in|into|to) the public <domain>
public-domain: public <domain> mark
public-domain: no known <copyright> restrictions
public-domain: no rights <reserved>
public-domain: <gemeinfrei>
public-domain: dans le <domaine> public
public-domain: (de|en el) <dominio> público
proprietary: <proprietary> and confidential
proprietary: confidential and <proprietary>
proprietary: end user licen[sc]e <agreement>
proprietary: <licensed> not sold
no-redistribution: <unauthorized|unauthorised> (copying|reproduction) (_ ){0,8}prohibited
no-redistribution: may not be (_ ){0,4}<reproduced|redistributed|republished>
no-redistribution: no part of this (_ ){1,3}may be <reproduced>
no-redistribution: <nachdruck> (_ ){0,3}verboten
no-redistribution: reproduction (_ ){0,4}<interdite>
no-redistribution: <prohibida> (su|la) reproducción
non-commercial: for (personal )?(and |or )?non <commercial> (use|purposes) only
non-commercial: not for <commercial> (use|purposes)
non-commercial: for (academic|research|educational) <purposes> only
no-ai-training: may not be used (to|for) <train|training> (_ ){0,2}(ai|artificial|machine learning)
no-ai-training: including (those|rights) for text and data <mining>
"""


def _expand_family(label: str, name_pattern: str, versions: str) -> str:
    """Build rule lines for the unversioned name and each version; "2.0" also matches "2"."""
    lines = [f"{label}: {name_pattern}"]
    for version in versions.split():
        major, minor = version.split(".")
        version_pattern = f"{major}( 0)?" if minor == "0" else f"{major} {minor}"
        lines.append(f"{label}-{version}: {name_pattern} V{version_pattern}")
    return "\n".join(lines)


def _cc_families() -> list[tuple[str, str, str]]:
    """Build abbreviation, URL and full-name entries for each Creative Commons license."""
    families = []
    for terms in _CC_VARIANTS:
        short_name = " ".join(["by", *terms])
        full_name = " ".join(["attribution", *(_CC_TERMS[term] for term in terms)])
        patterns = (
            f"<cc> {short_name}",
            f"<creativecommons> org licenses {short_name}",
            f"creative <commons> ({short_name}|{full_name})( licen[sc]e)?",
        )
        families += [
            ("-".join(["cc-by", *terms]), pattern, _CC_VERSIONS) for pattern in patterns
        ]
    return families


BASE_RULES = tuple(parse_rules(BASE_PHRASES, 0.5))

RULES = (
    *parse_rules(_LICENSE_TEXT_PATTERNS, 1.0),
    *parse_rules(_URL_PATTERNS, 0.95),
    *parse_rules(
        "\n".join(_expand_family(*spec) for spec in (*_FAMILIES, *_cc_families())), 0.9
    ),
    *parse_rules(_NAME_PATTERNS, 0.9),
    *parse_rules(_ABBREVIATIONS, 0.7),
    *parse_rules(_NOTICES, 0.5),
)
