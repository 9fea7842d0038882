"""Licence detection rules, grouped in descending order of confidence.

Each table row holds a label, a keyword and a regular expression. Patterns are matched against whole
lowercase words joined by single spaces, so "Version 2.0" is normalized to "version 2 0". The keyword is a
word that every match contains. In a pattern, ``<2 0>`` expands to the common spellings of that version.
"""

import re
from typing import NamedTuple


class LicenseRule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    confidence: float


# SPDX identifiers and licence URLs.
_IDENTIFIER_TABLE = r"""
0bsd            spdx            spdx licen[sc]e identifier 0bsd
agpl-3.0        spdx            spdx licen[sc]e identifier agpl 3 0(?: only| or later)?
apache-2.0      spdx            spdx licen[sc]e identifier apache 2 0
artistic-2.0    spdx            spdx licen[sc]e identifier artistic 2 0
bsd-2-clause    spdx            spdx licen[sc]e identifier bsd 2 clause
bsd-3-clause    spdx            spdx licen[sc]e identifier bsd 3 clause
bsl-1.0         spdx            spdx licen[sc]e identifier bsl 1 0
cc0             spdx            spdx licen[sc]e identifier cc0 1 0
epl-2.0         spdx            spdx licen[sc]e identifier epl 2 0
gpl-2.0         spdx            spdx licen[sc]e identifier gpl 2 0(?: only| or later)?
gpl-3.0         spdx            spdx licen[sc]e identifier gpl 3 0(?: only| or later)?
isc             spdx            spdx licen[sc]e identifier isc
lgpl-2.1        spdx            spdx licen[sc]e identifier lgpl 2 1(?: only| or later)?
lgpl-3.0        spdx            spdx licen[sc]e identifier lgpl 3 0(?: only| or later)?
mit             spdx            spdx licen[sc]e identifier mit
mit-0           spdx            spdx licen[sc]e identifier mit 0
mpl-2.0         spdx            spdx licen[sc]e identifier mpl 2 0
unlicense       spdx            spdx licen[sc]e identifier unlicense
zlib            spdx            spdx licen[sc]e identifier zlib
agpl-3.0        agpl            gnu org licenses agpl(?: 3 0)?
apache-1.1      apache          apache org licenses license 1 1
apache-2.0      apache          apache org licenses license 2 0
bsd-2-clause    opensource      opensource org licenses? bsd 2 clause
bsd-3-clause    opensource      opensource org licenses? bsd 3 clause
bsl-1.0         boost           boost org license 1 0 txt
cc-by           creativecommons creativecommons org licenses by
cc-by-nc        creativecommons creativecommons org licenses by nc
cc-by-nc-nd     creativecommons creativecommons org licenses by (?:nc nd|nd nc)
cc-by-nc-sa     creativecommons creativecommons org licenses by nc sa
cc-by-nd        creativecommons creativecommons org licenses by nd
cc-by-sa        creativecommons creativecommons org licenses by sa
cc0             creativecommons creativecommons org publicdomain zero
epl-1.0         eclipse         eclipse org legal epl v10
epl-2.0         eclipse         eclipse org legal epl (?:2 0|v20)
gfdl            fdl             gnu org (?:licenses|copyleft) fdl
gpl-2.0         gnu             gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0         gnu             gnu org licenses gpl 3 0
isc             opensource      opensource org licenses? isc
lgpl-2.1        lgpl            gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0        lgpl            gnu org licenses lgpl 3 0
mit             opensource      opensource org licenses? mit(?: license php)?
mpl-2.0         mozilla         mozilla org (?:en us )?mpl 2 0
odbl            opendatacommons opendatacommons org licenses odbl
odc-by          opendatacommons opendatacommons org licenses by
ofl             sil             scripts sil org ofl
ogl-uk          nationalarchives nationalarchives gov uk doc open government licence
pddl            opendatacommons opendatacommons org licenses pddl
public-domain   creativecommons creativecommons org publicdomain mark
unlicense       unlicense       https? (?:www )?unlicense org
wtfpl           wtfpl           https? (?:www )?wtfpl net
"""

# Clauses from licence texts and their standard notices.
_CLAUSE_TABLE = r"""
0bsd            hereby          distribute this software for any purpose with or without fee is hereby granted the software is provided
agpl-3.0        affero          gnu affero general public license as published by the free software foundation (?:either )?version 3
apache-2.0      asf             licensed to the apache software foundation asf under one or more contributor license agreements
apache-2.0      apache          apache license version 2 0 the license you may not use this (?:file|software|work) except in compliance
beerware        beer            you think this stuff is worth it you can buy (?:me|us) a beer in return
bsd             redistribution  redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause    endorse         nor the names of (?:its|their|the) contributors may be used to endorse or promote products
bsd-4-clause    advertising     all advertising materials mentioning features or use of this software must display
bsl-1.0         hereby          permission is hereby granted free of charge to any person or organization obtaining a copy
cc0             waived          has waived all copyright and related or neighbou?ring rights
cddl            cddl            cddl header start
epl             eclipse         made available under the terms of the eclipse public license
gfdl            invariant       with no invariant sections (?:with )?no front cover texts and (?:with )?no back cover texts
gpl-2.0         gnu             gnu general public license as published by the free software foundation (?:either )?version 2
gpl-3.0         gnu             gnu general public license as published by the free software foundation (?:either )?version 3
hpnd            hereby          and its documentation for any purpose and without fee is hereby granted
isc             hereby          distribute this software for any purpose with or without fee is hereby granted provided that
json            evil            the software shall be used for good not evil
lgpl-2.0        gnu             gnu library general public license as published by the free software foundation (?:either )?version 2
lgpl-2.1        lesser          gnu lesser general public license as published by the free software foundation (?:either )?version 2 1
lgpl-3.0        lesser          gnu lesser general public license as published by the free software foundation (?:either )?version 3
mit             hereby          permission is hereby granted free of charge to any person obtaining a copy of this software
mpl-1.1         mozilla         contents of this file are subject to the mozilla public license version 1 1
mpl-2.0         mozilla         this source code form is subject to the terms of the mozilla public license v 2 0
ofl             font            this font software is licensed under the sil open font license
postgresql      hereby          without fee and without a written agreement is hereby granted
public-domain   disclaims       the authors? disclaims copyright to this source code
unlicense       unencumbered    this is free and unencumbered software released into the public domain
zlib            misrepresented  the origin of this software must not be misrepresented
cc-by           unrestricted    permits unrestricted use distribution and reproduction in any medium provided (?:that )?the original
cc-by-nc        unrestricted    permits unrestricted non ?commercial use distribution and reproduction in any medium
proprietary     reproduced      no part of this (?:publication|book|work|document|website) may be reproduced
proprietary     rewritten       may not be published broadcast rewritten or redistributed
proprietary     prohibited      unauthori[sz]ed (?:copying|reproduction|distribution|use)(?: [^ ]+){0,8} is (?:strictly )?prohibited
"""

# Licence names with a version or variant.
_VERSIONED_NAME_TABLE = r"""
afl-3.0         academic        academic free licen[sc]e <3 0>
agpl-3.0        affero          (?:gnu )?affero (?:general public licen[sc]e|gpl) <3 0>
agpl-3.0        agpl            (?:gnu )?agpl <3 0>
agpl-3.0        agplv3          (?:gnu )?agplv3
apache-1.1      apache          apache (?:software )?licen[sc]e <1 1>
apache-2.0      apache          apache (?:software )?licen[sc]e <2 0>
apache-2.0      apache          apache <2 0> licen[sc]ed?
apsl-2.0        apple           apple public source licen[sc]e <2 0>
artistic-1.0    artistic        artistic licen[sc]e <1 0>
artistic-2.0    artistic        artistic licen[sc]e <2 0>
bsd-2-clause    bsd             (?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: licen[sc]e)?
bsd-2-clause    freebsd         freebsd licen[sc]e
bsd-3-clause    bsd             (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: licen[sc]e)?
bsd-3-clause    bsd             (?:new|modified|revised) bsd licen[sc]e
bsd-4-clause    bsd             (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd) licen[sc]e
0bsd            bsd             (?:bsd zero clause|zero clause bsd)(?: licen[sc]e)?
cc-by           cc              cc by [1-4] [05]
cc-by-nc        cc              cc by nc(?: [1-4] [05])?
cc-by-nc-nd     cc              cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa     cc              cc by nc sa(?: [1-4] [05])?
cc-by-nd        cc              cc by nd(?: [1-4] [05])?
cc-by-sa        cc              cc by sa(?: [1-4] [05])?
cc-by           commons         creative commons attribution
cc-by-nc        commons         creative commons attribution non ?commercial
cc-by-nc-nd     commons         creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc-sa     commons         creative commons attribution non ?commercial share ?alike
cc-by-nd        commons         creative commons attribution no ?deriv(?:s|atives|ative works)
cc-by-sa        commons         creative commons attribution share ?alike
cc-by           namensnennung   creative commons namensnennung
cc-by-nc        namensnennung   (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-nd        namensnennung   (?:creative commons )?namensnennung keine bearbeitung(?:en)?
cc-by-sa        namensnennung   (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc        commerciale     (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-nd        modification    (?:creative commons )?attribution pas de modification
cc-by-sa        partage         (?:creative commons )?attribution partage dans les mêmes conditions
cc-by           commons         creative commons (?:atribución|reconocimiento)
cc-by-nc        commons         creative commons (?:atribución|reconocimiento) no ?comercial
cc-by-nd        commons         creative commons (?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?
cc-by-sa        commons         creative commons (?:atribución|reconocimiento) compartir ?igual
cc0             cc0             cc0 1 0(?: universal)?
cc0             commons         creative commons (?:zero|cc0)
cddl-1.0        cddl            cddl <1 0>
cddl-1.1        cddl            cddl <1 1>
cecill-b        cecill          cecill b
cecill-c        cecill          cecill c
ecl-2.0         educational     educational community licen[sc]e <2 0>
elastic-2.0     elastic         elastic licen[sc]e <2 0>
epl-1.0         eclipse         eclipse public licen[sc]e <1 0>
epl-2.0         eclipse         eclipse public licen[sc]e <2 0>
eupl-1.1        eupl            eupl <1 1>
eupl-1.2        eupl            eupl <1 2>
gfdl-1.2        gnu             gnu free documentation licen[sc]e <1 2>
gfdl-1.3        gnu             gnu free documentation licen[sc]e <1 3>
gpl-1.0         gnu             gnu general public licen[sc]e <1 0>
gpl-2.0         gnu             gnu general public licen[sc]e (?:gpl )?<2 0>
gpl-2.0         gnu             version 2 of the gnu general public licen[sc]e
gpl-2.0         gpl             (?:gnu )?gpl <2 0>
gpl-2.0         gplv2           (?:gnu )?gplv2
gpl-3.0         gnu             gnu general public licen[sc]e (?:gpl )?<3 0>
gpl-3.0         gnu             version 3 of the gnu general public licen[sc]e
gpl-3.0         gpl             (?:gnu )?gpl <3 0>
gpl-3.0         gplv3           (?:gnu )?gplv3
lgpl-2.0        gnu             gnu library general public licen[sc]e <2 0>
lgpl-2.1        lesser          (?:gnu )?lesser general public licen[sc]e (?:lgpl )?<2 1>
lgpl-2.1        lgpl            (?:gnu )?lgpl <2 1>
lgpl-2.1        lgplv2          (?:gnu )?lgplv2 1
lgpl-3.0        lesser          (?:gnu )?lesser general public licen[sc]e (?:lgpl )?<3 0>
lgpl-3.0        lgpl            (?:gnu )?lgpl <3 0>
lgpl-3.0        lgplv3          (?:gnu )?lgplv3
lppl-1.3        latex           latex project public licen[sc]e (?:either )?<1 3>c?
mit-0           attribution     mit no attribution(?: licen[sc]e)?
mpl-1.1         mozilla         mozilla public licen[sc]e <1 1>
mpl-1.1         mpl             mpl <1 1>
mpl-2.0         mozilla         mozilla public licen[sc]e <2 0>
mpl-2.0         mpl             mpl <2 0>
ofl-1.1         font            (?:sil )?open font licen[sc]e <1 1>
ogl-uk-3.0      licence         open government licence <3 0>
osl-3.0         software        open software licen[sc]e <3 0>
php-3.01        php             version 3 01 of the php licen[sc]e
zpl-2.1         zope            zope public licen[sc]e (?:zpl )?<2 1>
"""

# Unversioned licence names and reserved-rights notices.
_NAME_TABLE = r"""
afl             academic        academic free licen[sc]e
agpl            affero          (?:gnu )?affero (?:general public licen[sc]e|gpl)
agpl            agpl            (?:under the|gnu) agpl|agpl licen[sc]ed?
apache          apache          apache (?:software licen[sc]e|licence|lizenz)|licen(?:ce|cia) apache
apsl            apple           apple public source licen[sc]e
artistic        artistic        (?:perl|under the|terms of the) artistic licen[sc]e
blueoak         oak             blue oak model licen[sc]e
bsd             bsd             bsd (?:style )?licen[sc]ed?
bsl-1.0         boost           boost software licen[sc]e
busl            license         business source license
cc              commons         creative commons licen[sc]ed?|licen(?:ce|cia) creative commons|creative commons lizenz
cc0             cc0             cc0
cddl            license         common development and distribution license
cdla-permissive permissive      (?:cdla|community data license agreement) permissive
cdla-sharing    sharing         (?:cdla|community data license agreement) sharing
cecill          cecill          cecill licen[sc]e|licence cecill
cpal            attribution     common public attribution licen[sc]e
cpl             license         common public license
dl-de           datenlizenz     datenlizenz deutschland
edl             eclipse         eclipse distribution licen[sc]e
epl             eclipse         eclipse public licen[sc]e
etalab          ouverte         licence ouverte(?: etalab)?
eupl            european        european union public licen[sc]e
fal             art             free art licen[sc]e|licence art libre
gfdl            gnu             gnu (?:free documentation licen[sc]e|fdl|lizenz für freie dokumentation)
gfdl            gfdl            gfdl
gpl             gnu             gnu (?:general public licence|public licen[sc]e|gpl)
gpl             gnu             licence publique générale gnu|licencia pública general (?:de )?gnu
gpl             gpl             under (?:the )?gpl|gpl licen[sc]ed?
ipl             ibm             ibm public licen[sc]e
isc             isc             isc licen[sc]ed?
lgpl            gnu             gnu (?:lesser|library) (?:general public licen[sc]e|gpl)
lgpl            lgpl            (?:under the|gnu) lgpl|lgpl licen[sc]ed?
lppl            latex           latex project public licen[sc]e
mit             mit             mit (?:licence|licensed|style licen[sc]e)|licen(?:ce|cia) mit
mit             mit             (?:licen[sc]ed|released|distributed) under (?:the )?mit(?: licen[sc]e)?
mit             expat           expat licen[sc]e
mpl             mozilla         mozilla public licen[sc]e
ms-pl           microsoft       microsoft public licen[sc]e
ms-rl           microsoft       microsoft reciprocal licen[sc]e
mulan           mulan           mulan (?:permissive software licen[sc]e|psl)
ncsa            ncsa            ncsa open source licen[sc]e
odbl            database        open database licen[sc]e
odbl            odbl            odbl
odc-by          commons         open data commons attribution licen[sc]e
ofl             font            (?:sil )?open font licen[sc]e
ogl-uk          licence         open government licence
openrail        openrail        (?:creativeml |bigscience )?openrail(?: m)?
openssl         openssl         openssl licen[sc]e
opl             publication     open publication licen[sc]e
pddl            dedication      public domain dedication and licen[sc]e
polyform        polyform        polyform (?:noncommercial|shield|strict|small business|perimeter) licen[sc]e
postgresql      postgresql      postgresql licen[sc]e
psf             python          python software foundation licen[sc]e
qpl             q               q public licen[sc]e
ruby            ruby            (?:under the|terms of the) ruby licen[sc]e
sspl            license         server side public license
unicode         unicode         unicode (?:data files and software )?licen[sc]e
unlicense       unlicense       the unlicense
upl             permissive      universal permissive licen[sc]e
vim             vim             vim licen[sc]e
w3c             w3c             w3c (?:software|document|software and document) (?:notice and )?licen[sc]e
wtfpl           wtfpl           wtfpl
x11             x11             x11 licen[sc]e
zlib            zlib            zlib (?:libpng )?licen[sc]e
public-domain   domain          (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain   domain          this (?:work|file|text|image|code) is in the public domain
public-domain   gemeinfrei      (?:werk|datei|text) ist gemeinfrei
non-commercial  only            for (?:personal (?:and |or )?)?non ?commercial (?:use|purposes) only
non-commercial  commercial      not for commercial use|commercial use is (?:prohibited|not permitted|forbidden)
no-ai-training  train           (?:may|must|shall) not be used to train (?:ai|artificial intelligence|machine learning|language models)
no-ai-training  mining          rights (?:are )?reserved including (?:those|rights) for text and data mining
proprietary     reserved        all rights (?:are )?reserved
proprietary     vorbehalten     alle rechte vorbehalten
proprietary     réservés        tous droits réservés
proprietary     reservados      todos los derechos reservados|todos os direitos reservados
proprietary     riservati       tutti i diritti (?:sono )?riservati
proprietary     voorbehouden    alle rechten voorbehouden
proprietary     proprietary     proprietary and confidential|confidential and proprietary
proprietary     agreement       end user licen[sc]e agreement
"""

# Generic mentions of the four most common licence families.
_PHRASE_TABLE = r"""
gpl             gnu             gnu general public license
apache          apache          apache license
cc-by           cc              cc by
mit             license         mit license
"""


def _build_version_pattern(version: re.Match) -> str:
    major, minor = version.groups()
    return rf"(?:version |ver |v ?)?{major}" + (
        r"(?: 0|(?! [1-9] ))" if minor == "0" else f" {minor}"
    )


def _parse_rules(table: str, confidence: float) -> tuple[LicenseRule, ...]:
    rows = (line.split(maxsplit=2) for line in table.strip().splitlines())
    return tuple(
        LicenseRule(
            label,
            keyword,
            re.sub(r"<(\d) (\d)>", _build_version_pattern, pattern),
            confidence,
        )
        for label, keyword, pattern in rows
    )


BASE_RULES = _parse_rules(_PHRASE_TABLE, 0.5)
RULES = (
    _parse_rules(_IDENTIFIER_TABLE, 1.0)
    + _parse_rules(_CLAUSE_TABLE, 0.95)
    + _parse_rules(_VERSIONED_NAME_TABLE, 0.9)
    + _parse_rules(_NAME_TABLE, 0.7)
    + BASE_RULES
)
