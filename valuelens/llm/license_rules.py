"""Signatures of licences: label, keywords of which every match has one as a word, and a regular expression.

They are matched against the words of a text in lower case with single blanks between, so ``Apache-2.0`` reads
``apache 2 0``.  An expression covers whole words.  The groups go from strong to weak evidence.
"""

# Sentences that stand in a licence itself or in the notice that applies it.
_TEXTS = r"""
apache-2.0 | apache | licensed under the apache license version 2 0(?: the license)?
apache-2.0 | apache | apache license version 2 0 january 2004
apache-1.1 | apache | the apache software license version 1 1
apache-1.1 | apache | products derived from this software may not be called apache nor may apache appear in their name
mit | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: the software)?(?: to deal in the software without restriction)?
mit | permission | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
x11 | advertising | except as contained in this notice the names? of (?:\S+ ){1,12}shall not be used in advertising or otherwise to promote the sale
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted(?: provided that the following conditions are met)?
bsd-2-clause | redistributions | redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution(?= this software is provided)
bsd-3-clause | endorse | neither the names? of (?:\S+ ){1,16}may be used to endorse or promote products derived from this software
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
isc | permission | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that
0bsd | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted(?! provided)
zlib | warranty | this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software
zlib | altered | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
boost-1.0 | permission | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
unlicense | domain | this is free and unencumbered software released into the public domain
wtfpl | license | everyone is permitted to copy and distribute verbatim or modified copies of this license document(?= (?:\S+ ){0,45}you just do what)
gpl-2.0 | public | under the terms of the gnu general public license version 2(?: only)?
gpl-2.0 | public | gnu general public license as published by the free software foundation(?: either)? version 2(?: of the license)?(?! or)
gpl-2.0-or-later | public | gnu general public license as published by the free software foundation(?: either)? version 2(?: of the license)? or at your option any later version
gpl-3.0 | public | under the terms of the gnu general public license version 3(?: only)?
gpl-3.0 | public | licensed under the gnu general public license version 3
gpl-3.0 | public | gnu general public license as published by the free software foundation(?: either)? version 3(?: of the license)?(?! or)
gpl-3.0-or-later | public | gnu general public license as published by the free software foundation(?: either)? version 3(?: of the license)? or at your option any later version
lgpl-2.1 | public | gnu lesser general public license as published by the free software foundation(?: either)? version 2 1(?: of the license)?(?! or)
lgpl-2.1-or-later | public | gnu lesser general public license as published by the free software foundation(?: either)? version 2 1(?: of the license)? or at your option any later version
lgpl-3.0 | public | gnu lesser general public license as published by the free software foundation(?: either)? version 3(?: of the license)?(?! or)
lgpl-3.0-or-later | public | gnu lesser general public license as published by the free software foundation(?: either)? version 3(?: of the license)? or at your option any later version
lgpl-2.0 | public | gnu library general public license as published by the free software foundation(?: either)? version 2(?: of the license)?
agpl-3.0 | public | gnu affero general public license as published by the free software foundation(?: either)? version 3(?: of the license)?(?! or)
agpl-3.0-or-later | public | gnu affero general public license as published by the free software foundation(?: either)? version 3(?: of the license)? or at your option any later version
gfdl-1.1 | documentation | under the terms of the gnu free documentation license version 1 1
gfdl-1.2 | documentation | under the terms of the gnu free documentation license version 1 2
gfdl-1.3 | documentation | under the terms of the gnu free documentation license version 1 3
mpl-1.1 | mozilla | subject to the mozilla public license version 1 1
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v(?:ersion)? ?2 0
mpl-2.0 | mozilla | if a copy of the mpl was not distributed with this file you can obtain one at (?:https? )?(?:www )?mozilla org mpl 2 0
epl-1.0 | eclipse | made available under the terms of the eclipse public license v(?:ersion)? ?1 0
epl-2.0 | eclipse | made available under the terms of the eclipse public license v(?:ersion)? ?2(?: 0)?
cddl-1.0 | distribution | subject to the terms of the common development and distribution license(?: version 1 0)?
osl-3.0 | software | licensed under the open software license version 3 0
afl-3.0 | academic | licensed under the academic free license version 3 0
artistic-2.0 | verbatim | everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed(?= preamble this license establishes)
ofl-1.1 | font | this font software is licensed under the sil open font license version 1 1
cc0-1.0 | waived | has waived all copyright and related or neighbou?ring rights
cc0-1.0 | domain | the person who associated a work with this deed has dedicated the work to the public domain
cc-by-4.0 | commons | this work is licensed under (?:a|the) creative commons attribution 4 0 international license
cc-by-sa-4.0 | commons | this work is licensed under (?:a|the) creative commons attribution share ?alike 4 0 international license
cc-by-nd-4.0 | commons | this work is licensed under (?:a|the) creative commons attribution no ?deriv(?:ative)?s 4 0 international license
cc-by-nc-4.0 | commons | this work is licensed under (?:a|the) creative commons attribution non ?commercial 4 0 international license
cc-by-nc-sa-4.0 | commons | this work is licensed under (?:a|the) creative commons attribution non ?commercial share ?alike 4 0 international license
cc-by-nc-nd-4.0 | commons | this work is licensed under (?:a|the) creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0 international license
openssl | openssl | this product includes software developed by the openssl project for use in the openssl toolkit
php-3.01 | php | this product includes php software freely available from
psf-2.0 | python | this license agreement is between the python software foundation
ncsa | permission | permission is hereby granted free of charge (?:\S+ ){10,30}to deal with the software without restriction
hpnd | permission | permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
postgresql | permission | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
curl | permission | permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies except as contained
bsl-1.1 | business | use of the licensed work is governed by the business source license
sspl-1.0 | server | subject to the terms of the server side public license version 1
elastic-2.0 | elastic | licensed under the elastic license 2 0
jsonl | evil | the software shall be used for good not evil
beerware | beer | if we meet some day and you think this stuff is worth it you can buy me a beer in return
proprietary | confidential proprietary | this (?:software|document|file|work) is (?:the )?(?:confidential|proprietary)(?: and (?:confidential|proprietary))?(?: information)? of
proprietary | copying | unauthori[sz]ed copying of this file via any medium is strictly prohibited
proprietary | reproduced | no part of this (?:publication|book|document|work|site|website) may be reproduced(?: stored| distributed| or transmitted)?
"""

# Names, identifiers and addresses of licences.
_NAMES = r"""
apache-2.0 | apache | apache (?:software )?license(?: version| v)? 2(?: 0)?
apache-2.0 | apache | apache 2 0(?: license)?
apache-2.0 | apache | (?:www )?apache org licenses license 2 0
apache-1.0 | apache | apache (?:software )?license(?: version| v)? 1 0
apache-1.1 | apache | apache (?:software )?license(?: version| v)? 1 1
mit | mit | (?:the )?mit licen[cs]ed?
mit | mit | opensource org licenses mit
mit | identifier | spdx license identifier mit
mit | expat | (?:the )?expat licen[cs]e
mit-0 | mit | mit no attribution
x11 | x11 | x11 licen[cs]e
bsd | bsd | (?:the )?bsd(?: style)? licen[cs]e
bsd-2-clause | bsd | (?:bsd 2 clause|2 clause bsd)(?: licen[cs]e)?
bsd-2-clause | bsd | (?:simplified|freebsd) bsd licen[cs]e
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd)(?: licen[cs]e)?
bsd-3-clause | bsd | (?:new|revised|modified) bsd licen[cs]e
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[cs]e)?
0bsd | bsd | zero clause bsd(?: licen[cs]e)?
isc | isc | (?:the )?isc licen[cs]e
isc | identifier | spdx license identifier isc
zlib | zlib | (?:the )?zlib(?: libpng)? licen[cs]e
libpng | libpng | libpng licen[cs]e
boost-1.0 | boost | boost software licen[cs]e(?: version)?(?: 1 0)?
boost-1.0 | boost | (?:www )?boost org license 1 0 txt
unlicense | unlicense | the unlicense
unlicense | unlicense | (?:https? )?unlicense org
wtfpl | wtfpl | (?:the )?wtfpl(?: version 2)?
gpl-1.0 | public | gnu general public licen[cs]e(?: version| v) ?1
gpl-2.0 | public | gnu general public licen[cs]e(?: version| v) ?2(?: 0)?(?! or later)
gpl-2.0-or-later | public | gnu general public licen[cs]e(?: version| v) ?2(?: 0)? or later
gpl-3.0 | public | gnu general public licen[cs]e(?: version| v) ?3(?: 0)?(?! or later)
gpl-3.0-or-later | public | gnu general public licen[cs]e(?: version| v) ?3(?: 0)? or later
gpl-1.0 | gpl gplv1 gpl1 | (?:gnu )?gpl(?: version)? ?v?1(?: 0)?
gpl-2.0 | gpl gplv2 gpl2 | (?:gnu )?gpl(?: version)? ?v?2(?: 0)?(?: only)?(?! or later)
gpl-2.0-or-later | gpl gplv2 gpl2 | (?:gnu )?gpl(?: version)? ?v?2(?: 0)? or later
gpl-3.0 | gpl gplv3 gpl3 | (?:gnu )?gpl(?: version)? ?v?3(?: 0)?(?: only)?(?! or later)
gpl-3.0-or-later | gpl gplv3 gpl3 | (?:gnu )?gpl(?: version)? ?v?3(?: 0)? or later
gpl | gnu | (?:www )?gnu org (?:copyleft|licenses) gpl(?: \d \d)?(?: html| txt)?
lgpl-2.0 | public | gnu library general public licen[cs]e(?:(?: version| v) ?2(?: 0)?)?
lgpl-2.1 | public | gnu lesser general public licen[cs]e(?: version| v) ?2 1(?! or later)
lgpl-2.1-or-later | public | gnu lesser general public licen[cs]e(?: version| v) ?2 1 or later
lgpl-3.0 | public | gnu lesser general public licen[cs]e(?: version| v) ?3(?: 0)?(?! or later)
lgpl-3.0-or-later | public | gnu lesser general public licen[cs]e(?: version| v) ?3(?: 0)? or later
lgpl | public | (?:gnu )?lesser general public licen[cs]e
lgpl-2.1 | lgpl lgplv2 lgpl2 | (?:gnu )?lgpl(?: version)? ?v?2 1(?: only)?(?! or later)
lgpl-2.1-or-later | lgpl lgplv2 lgpl2 | (?:gnu )?lgpl(?: version)? ?v?2 1 or later
lgpl-3.0 | lgpl lgplv3 lgpl3 | (?:gnu )?lgpl(?: version)? ?v?3(?: 0)?(?: only)?(?! or later)
lgpl-3.0-or-later | lgpl lgplv3 lgpl3 | (?:gnu )?lgpl(?: version)? ?v?3(?: 0)? or later
agpl-3.0 | affero | (?:gnu )?affero general public licen[cs]e(?:(?: version| v) ?3(?: 0)?)?(?! or later)
agpl-3.0-or-later | affero | (?:gnu )?affero general public licen[cs]e(?: version| v) ?3(?: 0)? or later
agpl-3.0 | agpl agplv3 agpl3 | (?:gnu )?agpl(?: version)? ?v?3(?: 0)?(?: only)?(?! or later)
agpl-3.0-or-later | agpl agplv3 agpl3 | (?:gnu )?agpl(?: version)? ?v?3(?: 0)? or later
gfdl | documentation | gnu free documentation licen[cs]e
gfdl-1.2 | documentation | gnu free documentation licen[cs]e(?: version)? 1 2
gfdl-1.3 | documentation | gnu free documentation licen[cs]e(?: version)? 1 3
gfdl | gfdl | (?:gnu )?gfdl(?: 1 \d)?
mpl-1.0 | mozilla | mozilla public licen[cs]e(?: version| v)? ?1 0
mpl-1.1 | mozilla | mozilla public licen[cs]e(?: version| v)? ?1 1
mpl-2.0 | mozilla | mozilla public licen[cs]e(?: version| v)? ?2(?: 0)?
mpl-2.0 | mpl | mpl(?: version)? v?2 0
mpl-1.1 | mpl | mpl(?: version)? v?1 1
epl-1.0 | eclipse | eclipse public licen[cs]e(?: version| v)? ?1(?: 0)?
epl-2.0 | eclipse | eclipse public licen[cs]e(?: version| v)? ?2(?: 0)?
edl-1.0 | eclipse | eclipse distribution licen[cs]e(?: version| v)?(?: ?1 0)?
epl-2.0 | epl | epl v?2 0
cpl-1.0 | common | common public licen[cs]e(?: version| v)?(?: ?1 0)?
cddl-1.0 | distribution | common development and distribution license(?: version| v)?(?: 1 0)?(?! 1 1)
cddl-1.1 | distribution | common development and distribution license(?: version| v)? 1 1
cddl-1.0 | cddl | cddl(?:(?: version)? v?1 0)?(?! 1 1)
cddl-1.1 | cddl | cddl(?: version)? v?1 1
eupl-1.1 | european | european union public licen[cs]e(?: version| v)? ?1 1
eupl-1.2 | european | european union public licen[cs]e(?: version| v)? ?1 2
eupl-1.2 | eupl | eupl(?: version)? v?1 2
cecill-2.1 | cecill | cecill(?: free software)?(?: license)?(?: agreement)?(?: version| v)? 2 1
cecill-b | cecill | cecill b(?: license)?
cecill-c | cecill | cecill c(?: license)?
osl-3.0 | software | open software license(?: version| v)? ?3(?: 0)?
afl-3.0 | academic | academic free licen[cs]e(?: version| v)? ?3(?: 0)?
afl-2.1 | academic | academic free licen[cs]e(?: version| v)? ?2 1
artistic-1.0 | artistic | (?:the )?artistic licen[cs]e(?: version)?(?: 1 0)?(?! 2)
artistic-2.0 | artistic | (?:the )?artistic licen[cs]e(?: version)? 2(?: 0)?
ofl-1.0 | font | (?:sil )?open font licen[cs]e(?: version| v)? ?1 0
ofl-1.1 | font | (?:sil )?open font licen[cs]e(?:(?: version| v)? ?1 1)?(?! 1 0)
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
apsl-2.0 | apple | apple public source licen[cs]e(?: version| v)?(?: ?2 0)?
ibm-pl-1.0 | ibm | ibm public licen[cs]e(?: version| v)?(?: ?1 0)?
intel | intel | intel open source licen[cs]e
nasa-1.3 | nasa | nasa open source agreement(?: version| v)?(?: ?1 3)?
lppl-1.3c | latex | latex project public licen[cs]e(?: version| v)?(?: ?1 3c?)?
openssl | openssl | openssl licen[cs]e
php-3.01 | php | php licen[cs]e(?: version| v)?(?: ?3 01)?
psf-2.0 | python | python software foundation licen[cs]e(?: version| v)?(?: ?2)?
ruby | ruby | ruby licen[cs]e
vim | vim | vim licen[cs]e
w3c | w3c | w3c (?:software )?(?:notice and )?licen[cs]e
zpl-2.1 | zope | zope public licen[cs]e(?: version| v)?(?: ?2 1)?
ncsa | ncsa | (?:university of illinois )?ncsa open source licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
upl-1.0 | universal | universal permissive licen[cs]e(?: version| v)?(?: ?1 0)?
bsl-1.1 | business | business source licen[cs]e(?: version| v)?(?: ?1 1)?
sspl-1.0 | server | server side public licen[cs]e
elastic-2.0 | elastic | elastic licen[cs]e(?: version| v)? ?2(?: 0)?
polyform-nc | polyform | polyform noncommercial licen[cs]e
openrail | openrail | (?:creativeml |bigscience )?openrail(?: m)?(?: licen[cs]e)?
odbl-1.0 | database | (?:odc )?open database license(?: version| v)?(?: ?1 0)?
odbl-1.0 | odbl | odbl(?: 1 0)?
odc-by-1.0 | odc | (?:odc by|odc attribution licen[cs]e)(?: 1 0)?
pddl-1.0 | domain | public domain dedication and licen[cs]e
cdla-permissive-2.0 | data | community data license agreement permissive(?: version)?(?: 2 0)?
cdla-sharing-1.0 | data | community data license agreement sharing(?: version)?(?: 1 0)?
ogl-3.0 | government | open government licen[cs]e(?: version| v)? ?3(?: 0)?
ogl | government | open government licen[cs]e
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | commons | creative commons zero(?: v?1 0)?(?: universal)?
cc0-1.0 | publicdomain | creativecommons org publicdomain zero 1 0
public-domain-mark | publicdomain | creativecommons org publicdomain mark 1 0
cc-by-4.0 | creativecommons | creativecommons org licenses by 4 0
cc-by-3.0 | creativecommons | creativecommons org licenses by 3 0
cc-by-sa-4.0 | creativecommons | creativecommons org licenses by sa 4 0
cc-by-sa-3.0 | creativecommons | creativecommons org licenses by sa 3 0
cc-by-nd-4.0 | creativecommons | creativecommons org licenses by nd 4 0
cc-by-nc-4.0 | creativecommons | creativecommons org licenses by nc 4 0
cc-by-nc-3.0 | creativecommons | creativecommons org licenses by nc 3 0
cc-by-nc-sa-4.0 | creativecommons | creativecommons org licenses by nc sa 4 0
cc-by-nc-sa-3.0 | creativecommons | creativecommons org licenses by nc sa 3 0
cc-by-nc-nd-4.0 | creativecommons | creativecommons org licenses by nc nd 4 0
cc-by-nc-nd-3.0 | creativecommons | creativecommons org licenses by nc nd 3 0
cc-by-4.0 | commons | creative commons attribution 4 0(?: international)?(?: public)?(?: license)?
cc-by-3.0 | commons | creative commons attribution 3 0(?: unported)?(?: license)?
cc-by | commons | creative commons attribution(?: license)?
cc-by-sa-4.0 | commons | creative commons attribution share ?alike 4 0(?: international)?(?: public)?(?: license)?
cc-by-sa-3.0 | commons | creative commons attribution share ?alike 3 0(?: unported)?(?: license)?
cc-by-sa | commons | creative commons attribution share ?alike(?: license)?
cc-by-nd | commons | creative commons attribution no ?deriv(?:ative)?s(?: \d 0)?(?: license)?
cc-by-nc | commons | creative commons attribution non ?commercial(?: \d 0)?(?: license)?
cc-by-nc-sa | commons | creative commons attribution non ?commercial share ?alike(?: \d 0)?(?: license)?
cc-by-nc-nd | commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: \d 0)?(?: license)?
cc-by-4.0 | cc | cc by 4 0
cc-by-3.0 | cc | cc by 3 0
cc-by-2.0 | cc | cc by 2 0
cc-by-sa-4.0 | cc | cc by sa 4 0
cc-by-sa-3.0 | cc | cc by sa 3 0
cc-by-sa | cc | cc by sa
cc-by-nd-4.0 | cc | cc by nd 4 0
cc-by-nd | cc | cc by nd
cc-by-nc-4.0 | cc | cc by nc 4 0
cc-by-nc | cc | cc by nc
cc-by-nc-sa-4.0 | cc | cc by nc sa 4 0
cc-by-nc-sa | cc | cc by nc sa
cc-by-nc-nd-4.0 | cc | cc by nc nd 4 0
cc-by-nc-nd | cc | cc by nc nd
"""

# Phrases that tell of a licence or of reserved rights without naming terms.
_HINTS = r"""
gpl | gpl | (?:gnu )?gpl
lgpl | lgpl | (?:gnu )?lgpl
agpl-3.0 | agpl | (?:gnu )?agpl
mpl | mozilla | mozilla public licen[cs]e
epl | eclipse | eclipse public licen[cs]e
apache | apache | apache (?:software )?licen[cs]ed?
creative-commons | commons | (?:licensed )?under (?:a |the )?creative commons(?: licen[cs]e)?
public-domain | domain | (?:is |are )?(?:dedicated to|released into|placed in(?:to)?|in) the public domain
reserved | reserved | (?:some|no) rights reserved
proprietary | proprietary | proprietary (?:and confidential|licen[cs]e|software)
non-commercial | commercial | (?:for )?non commercial use only
copyright | copyright | copyright(?: c)?(?: \d{4}){1,4}
"""

# (strength, label, keywords, expression), the strongest first.
RULES = [(strength, label, keywords.split(), expression) for strength, group in enumerate((_TEXTS, _NAMES, _HINTS), 1)
         for label, keywords, expression in (line.split(" | ", 2) for line in group.strip().splitlines())]
