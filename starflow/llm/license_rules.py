"""License detection rules, in descending priority order.

Each line defines a label and a regular expression. Patterns match lowercase words joined by single
spaces, so "GPL-2.0" is normalized to "gpl 2 0". "@" marks the rule's keyword: a whole word that
every match must contain, with at most ``CONTEXT_WORDS`` matched words on either side. The LIC macro
matches either spelling of "license", VER an optional "version" and LATER "or any later version".
The label "-" marks an exclusion rule, which suppresses overlapping matches and is not reported.
Labels follow the SPDX identifiers.
"""

import re
from typing import NamedTuple

CONTEXT_WORDS = 16


class Rule(NamedTuple):
    label: str | None
    pattern: str
    priority: int

    @property
    def keyword(self) -> str:
        return re.search(r"@(\w+)", self.pattern)[1]


# Phrases that mention a license without applying it.
_EXCLUSION_RULES = """
-  not (?:licen[cs]ed |released |distributed )?under (?:the |an )?@mit(?: LIC)?
-  not (?:licen[cs]ed |released |distributed )?under (?:the |an )?@apache(?: LIC)?
-  not (?:licen[cs]ed |released |distributed )?under (?:the |a )?(?:gnu )?@gpl
-  not (?:licen[cs]ed |released |distributed )?under the (?:gnu )?@general public LIC
-  not (?:licen[cs]ed |released |distributed )?under (?:the |a )?@bsd(?: LIC)?
-  not (?:licen[cs]ed |released |available )?under (?:a |any )?creative @commons
-  not (?:yet )?in the public @domain
-  (?:in)?compatible with the (?:gnu )?@gpl
-  @gpl (?:in)?compatible
"""

# Machine-readable tags and license URLs.
_TAG_RULES = """
mit            @spdx license identifier mit
mit-0          @spdx license identifier mit 0
apache-2.0     @spdx license identifier apache 2 0
gpl-2.0        @spdx license identifier gpl 2 0(?: only)?
gpl-2.0+       @spdx license identifier gpl 2 0 or later
gpl-3.0        @spdx license identifier gpl 3 0(?: only)?
gpl-3.0+       @spdx license identifier gpl 3 0 or later
isc            @spdx license identifier isc
zlib           @spdx license identifier zlib
curl           @spdx license identifier curl
postgresql     @spdx license identifier postgresql
x11            @spdx license identifier x11
ncsa           @spdx license identifier ncsa
python-2.0     @spdx license identifier (?:python|psf) 2 0
mit            @opensource org licenses? mit
isc            @opensource org licenses? isc
bsd-2-clause   @opensource org licenses? bsd 2 clause
bsd-3-clause   @opensource org licenses? bsd 3 clause
apache-2.0     @apache org licenses license 2 0
gpl-2.0        @gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0        @gnu org licenses gpl 3 0
lgpl-2.1       @gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0       @gnu org licenses lgpl 3 0
agpl-3.0       @gnu org licenses agpl(?: 3 0)?
gfdl           @gnu org (?:licenses|copyleft) fdl
mpl-2.0        @mozilla org (?:en us )?mpl 2 0
epl-1.0        @eclipse org legal epl v10
epl-2.0        @eclipse org legal epl (?:2 0|v20)
bsl-1.0        @boost org license 1 0
unlicense      @unlicense org
ofl-1.1        scripts @sil org ofl
cc0-1.0        @creativecommons org publicdomain zero 1 0
public-domain  @creativecommons org publicdomain mark 1 0
cc-by          @creativecommons org licenses by [1-4] [05]
cc-by-sa       @creativecommons org licenses by sa
cc-by-nd       @creativecommons org licenses by nd
cc-by-nc       @creativecommons org licenses by nc
cc-by-nc-sa    @creativecommons org licenses by nc sa
cc-by-nc-nd    @creativecommons org licenses by nc nd
odbl-1.0       @opendatacommons org licenses odbl
odc-by-1.0     @opendatacommons org licenses by
pddl-1.0       @opendatacommons org licenses pddl
"""

# Excerpts from license texts.
_TEXT_RULES = """
mit            permission is @hereby granted free of charge to any person obtaining a copy
mit            shall be included in all copies or @substantial portions of the software
ofl-1.1        permission is @hereby granted free of charge (?:\\w+ ){8}font software
ofl-1.1        neither the @font software nor any of its individual components
bsl-1.0        permission is @hereby granted free of charge to any person or organization
isc            distribute this software for any purpose with or without @fee is hereby granted
hpnd           its documentation for any purpose and without @fee is hereby granted
postgresql     for any purpose without @fee and without a written agreement is hereby granted
bsd            @redistribution and use in source and binary forms with or without modification
bsd            @redistributions in binary form must reproduce the above copyright notice
bsd-3-clause   be used to @endorse or promote products derived from this software
bsd-4-clause   all @advertising materials mentioning features or use of this software
apache-2.0     unless required by @applicable law or agreed to in writing software distributed
apache-2.0     terms and conditions for use @reproduction and distribution
apache-2.0     licensed to the @apache software foundation asf under one or more contributor
gpl-2.0        the licenses for most software are designed to take away your @freedom
gpl-3.0        general public license is a free @copyleft license for software
agpl-3.0       affero general public license is a free @copyleft license for software
agpl-3.0       @cooperation with the community in the case of network server software
lgpl-2.1       the @lesser general public license applies to some specially designated
lgpl-3.0       gnu @lesser general public license incorporates the terms and conditions
gfdl           with no @invariant sections no front cover texts and no back cover texts
mpl-2.0        if a copy of the @mpl was not distributed with this file
mpl-2.0        this source code form is @incompatible with secondary licenses
epl            the @accompanying program is provided under the terms of this eclipse
cddl           when distributing covered code include this @cddl header in each file
zlib           the origin of this software must not be @misrepresented
zlib           altered source versions must be @plainly marked as such
unlicense      this is free and @unencumbered software released into the public domain
cc0-1.0        has @waived all copyright and related or neighbou?ring rights
beerware       you can buy me a @beer in return
json           the software shall be used for good not @evil
artistic       (?:modify it )?under the same terms as @perl(?: 5)? itself
ruby           under the same (?:terms|LIC) as @ruby(?: itself)?
openssl        includes software developed by the @openssl project
php-3.01       this source file is subject to version 3 01? of the @php LIC
fsfap          are permitted in any medium without @royalty provided the copyright notice
blessing       in place of a legal notice here is a @blessing
unicode        a copy of the @unicode data files and any associated documentation
commons-clause @commons clause LIC condition
proprietary    @unauthorized copying of this file via any medium is strictly prohibited
proprietary    no part of this (?:\\w+ ){1,2}may be @reproduced
"""

# License names with a version or variant.
_VERSION_RULES = """
apache-2.0     @apache (?:software )?(?:LIC )?VER2 0(?: LIC)?
apache-2.0     @apache (?:LIC VER2|VER2 LIC)
apache-1.1     @apache (?:software )?LIC VER1 1
apache-1.0     @apache (?:software )?LIC VER1 0
apache-2.0     @asl VER2 0
gpl-1.0        (?:gnu )?@general public LIC VER1(?: 0)?
gpl-2.0        (?:gnu )?@general public LIC (?:gpl )?VER2(?: 0)?
gpl-3.0        (?:gnu )?@general public LIC (?:gpl )?VER3(?: 0)?
gpl-2.0+       (?:gnu )?@general public LIC VER2(?: 0)? LATER
gpl-3.0+       (?:gnu )?@general public LIC VER3(?: 0)? LATER
gpl-2.0+       gnu @general public LIC as published by the free software foundation either VER2
gpl-3.0+       gnu @general public LIC as published by the free software foundation either VER3
gpl-2.0        version 2 of the gnu @general public LIC
gpl-3.0        version 3 of the gnu @general public LIC
gpl-2.0        (?:gnu )?@gpl VER2(?: 0)?
gpl-3.0        (?:gnu )?@gpl VER3(?: 0)?
gpl-2.0+       (?:gnu )?@gpl VER2(?: 0)? LATER
gpl-3.0+       (?:gnu )?@gpl VER3(?: 0)? LATER
gpl-2.0        @gplv2
gpl-3.0        @gplv3
gpl-2.0+       @gplv2 LATER
gpl-3.0+       @gplv3 LATER
lgpl-2.0       (?:gnu )?library @general public LIC VER2(?: 0)?
lgpl-2.1       (?:gnu )?@lesser general public LIC (?:lgpl )?VER2 1(?: LATER)?
lgpl-3.0       (?:gnu )?@lesser general public LIC (?:lgpl )?VER3(?: 0)?(?: LATER)?
lgpl-2.1       @lesser general public LIC as published by the (?:\\w+ ){3,4}VER2 1
lgpl-3.0       @lesser general public LIC as published by the (?:\\w+ ){3,4}VER3
lgpl-2.1       (?:gnu )?@lgpl VER2 1
lgpl-3.0       (?:gnu )?@lgpl VER3(?: 0)?
lgpl-2.1       @lgplv2 1
lgpl-3.0       @lgplv3
agpl-1.0       @affero general public LIC VER1(?: 0)?
agpl-3.0       (?:gnu )?@affero general public LIC (?:agpl )?VER3(?: 0)?(?: LATER)?
agpl-3.0       @affero general public LIC as published by the (?:\\w+ ){3,4}VER3
agpl-3.0       (?:gnu )?@agpl VER3(?: 0)?
agpl-3.0       @agplv3
gfdl-1.2       @gnu free documentation LIC VER1 2
gfdl-1.3       @gnu free documentation LIC VER1 3
mpl-1.1        @mozilla public LIC VER1 1
mpl-2.0        @mozilla public LIC VER2(?: 0)?
mpl-1.1        @mpl VER1 1
mpl-2.0        @mpl VER2(?: 0)?
epl-1.0        @eclipse public LIC VER1 0
epl-2.0        @eclipse public LIC VER2 0
epl-1.0        @epl VER1 0
epl-2.0        @epl VER2 0
cddl-1.0       @cddl VER1 0
cddl-1.1       @cddl VER1 1
eupl-1.1       @eupl VER1 1
eupl-1.2       @eupl VER1 2
bsd-2-clause   @bsd (?:2|two) clause(?: LIC)?
bsd-3-clause   @bsd (?:3|three) clause(?: LIC)?
bsd-4-clause   @bsd (?:4|four) clause(?: LIC)?
bsd-2-clause   (?:2 clause|two clause|simplified) @bsd(?: LIC)?
bsd-3-clause   (?:3 clause|three clause|new|modified|revised) @bsd LIC
bsd-4-clause   (?:4 clause|four clause|original) @bsd LIC
bsd-2-clause   @freebsd LIC
0bsd           @bsd zero clause(?: LIC)?
0bsd           @0bsd
mit-0          mit no @attribution(?: LIC)?
artistic-1.0   @artistic (?:LIC )?VER1 0
artistic-2.0   @artistic (?:LIC )?VER2 0
afl-3.0        @academic free LIC (?:afl )?VER3 0
osl-3.0        open @software LIC (?:osl )?VER3 0
bsl-1.0        @boost software LIC(?: VER1 0)?
busl-1.1       @business source LIC(?: VER1 1)?
sspl-1.0       @server side public LIC(?: VER1)?
elastic-2.0    @elastic LIC VER2(?: 0)?
ofl-1.1        (?:sil )?open @font LIC VER1 1
lppl-1.3c      @latex project public LIC VER1 3c?
cecill-2.1     @cecill (?:LIC )?VER2 1
cecill-b       @cecill b
cecill-c       @cecill c
zpl-2.1        @zope public LIC (?:zpl )?VER2 1
apsl-2.0       @apple public source LIC VER2 0
ecl-2.0        @educational community LIC VER2 0
upl-1.0        universal @permissive LIC(?: VER1 0)?
mulanpsl-2.0   @mulan (?:psl|permissive software LIC) VER2
cc0-1.0        @cc0(?: 1 0)?(?: universal)?
cc0-1.0        creative @commons zero
cc-by          @cc by [1-4] [05]
cc-by-sa       @cc by sa(?: [1-4] [05])?
cc-by-nd       @cc by nd(?: [1-4] [05])?
cc-by-nc       @cc by nc(?: [1-4] [05])?
cc-by-nc-sa    @cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd    @cc by nc nd(?: [1-4] [05])?
cc-by          creative commons @attribution
cc-by-sa       (?:creative commons )?@attribution share ?alike
cc-by-nd       (?:creative commons )?@attribution no ?deriv(?:s|atives|ative works)
cc-by-nc       (?:creative commons )?@attribution non ?commercial
cc-by-nc-sa    (?:creative commons )?@attribution non ?commercial share ?alike
cc-by-nc-nd    (?:creative commons )?@attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-sa       @namensnennung weitergabe unter gleichen bedingungen
cc-by-nc       @namensnennung nicht ?kommerziell
cc-by-sa       (?:creative commons )?@attribution partage dans les mêmes conditions
cc-by-nc       (?:creative commons )?@attribution pas d utilisation commerciale
cc-by-sa       @atribución compartir ?igual
cc-by-nc       @atribución no ?comercial
"""

# License names without a version.
_NAME_RULES = """
mit            @mit (?:style )?LICd?
mit            (?:under the|LIC) @mit
mit            @expat LIC
x11            @x11 LIC
apache         @apache (?:software |style )?LICd?
gpl            (?:gnu )?@general public LIC
gpl            (?:gnu|under the|LIC) @gpl
gpl            @gpl LICd?
lgpl           (?:gnu )?(?:lesser|library) @general public LIC
lgpl           (?:gnu )?@lgpl
agpl           (?:gnu )?@affero (?:general public LIC|gpl)
agpl           (?:gnu )?@agpl
gfdl           @gnu (?:free documentation LIC|fdl)
gfdl           @gfdl
bsd            @bsd (?:style |like )?LICd?
isc            @isc LIC
mpl            @mozilla public LIC
epl            @eclipse public LIC
bsd-3-clause   @eclipse distribution LIC
cddl           common development and @distribution LIC
cpl-1.0        @common public LIC
cpal-1.0       common public @attribution LIC
eupl           european @union public LIC
ms-pl          @microsoft public LIC
ms-rl          @microsoft reciprocal LIC
ipl-1.0        @ibm public LIC
npl            @netscape public LIC
artistic       (?:perl )?@artistic LIC
afl            @academic free LIC
zlib           @zlib (?:libpng )?LIC
libpng         @libpng LIC
openssl        @openssl LIC
openldap       @openldap public LIC
postgresql     @postgresql LIC
python-2.0     @python software foundation LIC
php            @php LIC
vim            @vim LIC
ncsa           university of illinois @ncsa open source LIC
nasa-1.3       @nasa open source agreement
w3c            @w3c software (?:and document )?(?:notice and )?LIC
ofl            (?:sil )?open @font LIC
lppl           @latex project public LIC
wtfpl          @wtfpl
unlicense      (?:the|LIC|identifier) @unlicense
odbl-1.0       open @database LIC
odc-by-1.0     open data @commons attribution LIC
pddl-1.0       public domain @dedication and LIC
cdla           @community data LIC agreement
ogl            open @government LIC
etalab-2.0     licence @ouverte
polyform       @polyform (?:noncommercial|shield|strict|small business|free trial)
hippocratic    @hippocratic LIC
openrail       @openrail(?: m)?
"""

# Rights statements that do not name a specific license.
_HINT_RULES = """
cc             creative @commons(?: LIC)?
public-domain  (?:in|into|to) the public @domain
public-domain  @gemeinfrei
proprietary    all rights @reserved
proprietary    alle rechte @vorbehalten
proprietary    tous droits @réservés
proprietary    todos los derechos @reservados
proprietary    todos os direitos @reservados
proprietary    tutti i diritti @riservati
proprietary    @proprietary and confidential
proprietary    confidential and @proprietary
proprietary    end user LIC @agreement
noncommercial  for non @commercial (?:use|purposes) only
noncommercial  for @noncommercial (?:use|purposes) only
noncommercial  for @personal use only
noncommercial  for (?:academic |educational or )?@research (?:use|purposes) only
"""

_PATTERN_MACROS = {
    "LIC": "licen[cs]e",
    "VER": "(?:version |ver |v ?)?",
    "LATER": "or (?:at your option )?(?:any )?(?:later|newer)(?: version)?",
}


def _parse_rules(rules_text: str, priority: int) -> list[Rule]:
    expanded = re.sub(
        "|".join(_PATTERN_MACROS), lambda match: _PATTERN_MACROS[match[0]], rules_text
    )
    entries = (line.split(maxsplit=1) for line in expanded.strip().splitlines())
    return [
        Rule(None if label == "-" else label, pattern, priority)
        for label, pattern in entries
    ]


RULES = (
    *_parse_rules(_EXCLUSION_RULES, 100),
    *_parse_rules(_TAG_RULES, 99),
    *_parse_rules(_TEXT_RULES, 95),
    *_parse_rules(_VERSION_RULES, 90),
    *_parse_rules(_NAME_RULES, 70),
    *_parse_rules(_HINT_RULES, 40),
)
