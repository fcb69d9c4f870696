"""Signature rules for licence notices.

One rule a line: label, keyword, pattern. Rules stand in order of priority, exact notices
before names, names before vague hints. Patterns are regular expressions over lower-case
words with one blank between them and without punctuation, so "GPL-2.0" reads "gpl 2 0".
A text without the keyword is not searched for the pattern.
"""

SIGNATURES = r"""
agpl-3.0-or-later | affero | gnu affero general public license .{0,80}either version 3 (?:of the license )?or (?:at your option )?any later version
agpl-3.0 | affero | (?:gnu )?affero general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?3(?: 0)?
agpl-1.0 | affero | affero general public license (?:version|v) ?1(?: 0)?
agpl-3.0 | agpl | agpl ?v?3(?: 0)?(?: only| or later)?
lgpl-3.0-or-later | lesser | gnu lesser general public license .{0,80}either version 3 (?:of the license )?or (?:at your option )?any later version
lgpl-2.1-or-later | lesser | gnu lesser general public license .{0,80}either version 2 1 (?:of the license )?or (?:at your option )?any later version
lgpl-3.0 | lesser | (?:gnu )?lesser general public license (?:version|v) ?3(?: 0)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public license (?:version|v) ?2 1
lgpl-2.0-or-later | library general | gnu library general public license .{0,80}either version 2 (?:of the license )?or (?:at your option )?any later version
lgpl-2.0 | library general | gnu library general public license(?: (?:version|v) ?2(?: 0)?)?
lgpl-3.0 | lgpl | lgpl ?v?3(?: 0)?(?: only| or later)?
lgpl-2.1 | lgpl | lgpl ?v?2 1(?: only| or later)?
lgpl-2.0 | lgpl | lgpl ?v?2(?: 0)?(?: only| or later)?
gfdl-1.3 | free documentation | gnu free documentation license (?:version|v) ?1 3
gfdl-1.2 | free documentation | gnu free documentation license (?:version|v) ?1 2
gfdl-1.1 | free documentation | gnu free documentation license (?:version|v) ?1 1
gpl-3.0-or-later | general public | gnu general public license .{0,80}either version 3 (?:of the license )?or (?:at your option )?any later version
gpl-2.0-or-later | general public | gnu general public license .{0,80}either version 2 (?:of the license )?or (?:at your option )?any later version
gpl-3.0-or-later | general public | (?:gnu )?general public license (?:version|v) ?3(?: 0)? or later
gpl-2.0-or-later | general public | (?:gnu )?general public license (?:version|v) ?2(?: 0)? or later
gpl-3.0 | general public | (?:gnu )?general public license (?:version|v) ?3(?: 0)?
gpl-2.0 | general public | (?:gnu )?general public license (?:version|v) ?2(?: 0)?
gpl-1.0 | general public | (?:gnu )?general public license (?:version|v) ?1(?: 0)?
gpl-3.0-or-later | gpl | gpl ?v?3(?: 0)? or later
gpl-2.0-or-later | gpl | gpl ?v?2(?: 0)? or later
gpl-3.0 | gpl | gpl ?v?3(?: 0)?(?: only)?
gpl-2.0 | gpl | gpl ?v?2(?: 0)?(?: only)?
gpl-classpath-exception | classpath | (?:with the )?(?:gnu )?classpath exception
gpl-linking-exception | special exception | as a special exception .{0,60}permission to link
apache-2.0 | apache | licensed under the apache license version 2 0
apache-2.0 | apache | apache (?:software )?license(?: version| v)? ?2(?: 0)?
apache-2.0 | apache | apache org licenses license 2 0
apache-2.0 | apache | apache 2 0
apache-1.1 | apache | apache (?:software )?license(?: version| v)? ?1 1
apache-1.0 | apache | apache (?:software )?license(?: version| v)? ?1 0
mit | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | mit | (?:released|licensed|distributed|available) under the (?:terms of the )?mit license
mit | mit | opensource org licenses mit
mit | mit | spdx license identifier mit
mit-0 | mit | mit no attribution|mit 0
x11 | x11 | x11 license|mit x11
isc | isc | isc license
isc | permission to use copy modify | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd | 0bsd | 0bsd
0bsd | bsd zero | bsd zero clause
hpnd | historical permission | historical permission notice and disclaimer
bsd-4-clause | redistribution and use | redistribution and use in source and binary forms .{0,900}all advertising materials mentioning features
bsd-3-clause | redistribution and use | redistribution and use in source and binary forms .{0,900}neither the name
bsd-2-clause | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | bsd | bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd
bsd-2-clause | bsd | bsd 2 clause|2 clause bsd|simplified bsd|freebsd license
bsd-4-clause | bsd | bsd 4 clause|4 clause bsd|original bsd
bsd | bsd | bsd(?: style)? licen[cs]e
cc-by-nc-sa-4.0 | cc by | cc by nc sa 4 0
cc-by-nc-sa-3.0 | cc by | cc by nc sa 3 0
cc-by-nc-sa-2.0 | cc by | cc by nc sa 2 [05]
cc-by-nc-nd-4.0 | cc by | cc by nc nd 4 0
cc-by-nc-nd-3.0 | cc by | cc by nc nd 3 0
cc-by-nc-nd-2.0 | cc by | cc by nc nd 2 [05]
cc-by-nc-4.0 | cc by | cc by nc 4 0
cc-by-nc-3.0 | cc by | cc by nc 3 0
cc-by-nc-2.0 | cc by | cc by nc 2 [05]
cc-by-sa-4.0 | cc by | cc by sa 4 0
cc-by-sa-3.0 | cc by | cc by sa 3 0
cc-by-sa-2.0 | cc by | cc by sa 2 [05]
cc-by-nd-4.0 | cc by | cc by nd 4 0
cc-by-nd-3.0 | cc by | cc by nd 3 0
cc-by-nd-2.0 | cc by | cc by nd 2 [05]
cc-by-4.0 | cc by | cc by 4 0
cc-by-3.0 | cc by | cc by 3 0
cc-by-2.0 | cc by | cc by 2 [05]
cc-by-nc-sa | cc by | cc by nc sa
cc-by-nc-nd | cc by | cc by nc nd
cc-by-nc | cc by | cc by nc
cc-by-sa | cc by | cc by sa
cc-by-nd | cc by | cc by nd
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | publicdomain zero | creativecommons org publicdomain zero 1 0
cc-pdm-1.0 | publicdomain mark | creativecommons org publicdomain mark 1 0
cc-by-nc-sa-4.0 | creative commons | creative commons attribution non ?commercial share ?alike 4 0
cc-by-nc-sa-3.0 | creative commons | creative commons attribution non ?commercial share ?alike 3 0
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike
cc-by-nc-nd-4.0 | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)? 4 0
cc-by-nc-nd-3.0 | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)? 3 0
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?
cc-by-nc-4.0 | creative commons | creative commons attribution non ?commercial 4 0
cc-by-nc-3.0 | creative commons | creative commons attribution non ?commercial 3 0
cc-by-nc | creative commons | creative commons attribution non ?commercial
cc-by-sa-4.0 | creative commons | creative commons attribution share ?alike 4 0
cc-by-sa-3.0 | creative commons | creative commons attribution share ?alike 3 0
cc-by-sa | creative commons | creative commons attribution share ?alike
cc-by-nd-4.0 | creative commons | creative commons attribution no ?deriv(?:ative)?s?(?: works)? 4 0
cc-by-nd-3.0 | creative commons | creative commons attribution no ?deriv(?:ative)?s?(?: works)? 3 0
cc-by-nd | creative commons | creative commons attribution no ?deriv(?:ative)?s?(?: works)?
cc-by-4.0 | creative commons | creative commons attribution 4 0
cc-by-3.0 | creative commons | creative commons attribution 3 0
cc-by | creative commons | creative commons attribution
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa(?: [1-4] [05])?
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd(?: [1-4] [05])?
cc-by-nc | creativecommons | creativecommons org licenses by nc(?: [1-4] [05])?
cc-by-sa | creativecommons | creativecommons org licenses by sa(?: [1-4] [05])?
cc-by-nd | creativecommons | creativecommons org licenses by nd(?: [1-4] [05])?
cc-by | creativecommons | creativecommons org licenses by(?: [1-4] [05])?
creative-commons | creative commons | creative commons licen[cs]e
mpl-2.0 | mozilla | mozilla public license(?: version| v)? ?2(?: 0)?
mpl-1.1 | mozilla | mozilla public license(?: version| v)? ?1 1
mpl-1.0 | mozilla | mozilla public license(?: version| v)? ?1 0
mpl | mozilla | mozilla public license
mpl-2.0 | mpl | mpl ?v?2(?: 0)?
mpl-1.1 | mpl | mpl ?v?1 1
epl-2.0 | eclipse | eclipse public license(?: version| v)? ?2(?: 0)?
epl-1.0 | eclipse | eclipse public license(?: version| v)? ?1(?: 0)?
epl | eclipse | eclipse public license
edl-1.0 | eclipse | eclipse distribution license(?: version| v)?(?: ?1 0)?
epl-2.0 | epl | epl ?v?2 0
epl-1.0 | epl | epl ?v?1 0
cddl-1.1 | common development | common development and distribution license(?: cddl)?(?: version| v)? ?1 1
cddl-1.0 | common development | common development and distribution license(?: cddl)?(?:(?: version| v)? ?1 0)?
cddl-1.0 | cddl | cddl(?: 1 [01])?
cpl-1.0 | common public | common public license(?:(?: version| v)? ?1 0)?
ipl-1.0 | ibm public | ibm public license(?:(?: version| v)? ?1 0)?
cpal-1.0 | common public attribution | common public attribution license
eupl-1.2 | european union | european union public licen[cs]e(?: version| v)? ?1 2
eupl-1.1 | european union | european union public licen[cs]e(?: version| v)? ?1 1
eupl | european union | european union public licen[cs]e
eupl-1.2 | eupl | eupl ?v?1 2
cecill-2.1 | cecill | cecill(?: free software license agreement)?(?: version| v)? ?2 1
cecill-b | cecill | cecill b
cecill-c | cecill | cecill c
cecill | cecill | cecill
artistic-2.0 | artistic | artistic license(?: version| v)? ?2(?: 0)?
artistic-1.0 | artistic | artistic license(?: version| v)? ?1(?: 0)?
artistic | artistic | (?:perl )?artistic license
perl | same terms as perl | under the same terms as perl(?: itself)?
python-2.0 | python | python software foundation license(?: version| v)?(?: ?2)?
python-2.0 | psf | psf license(?: agreement)?
php-3.01 | php | php license(?: version| v)? ?3 01
php-3.0 | php | php license(?: version| v)? ?3 0
php | php | php license
ruby | ruby | ruby license|ruby s license
zlib | zlib | zlib(?: libpng)? license
zlib | without any express | this software is provided as is without any express or implied warranty in no event will the authors be held liable
libpng-2.0 | libpng | libpng license(?: version 2)?
libpng-2.0 | png reference | png reference library license(?: version 2)?
libtiff | libtiff | libtiff license
ijg | jpeg group | independent jpeg group
curl | curl | curl license
openssl | openssl | openssl license|openssl project for use in the openssl toolkit
ssleay | ssleay | (?:original )?ssleay license
boost-1.0 | boost | boost software license(?:(?: version| v)? ?1 0)?
ms-pl | microsoft | microsoft public license
ms-pl | ms pl | ms pl
ms-rl | microsoft | microsoft reciprocal license
ms-rl | ms rl | ms rl
ms-lpl | microsoft | microsoft limited public license
wtfpl | do what the | do what the (?:fuck|f k) you want to public license
wtfpl | wtfpl | wtfpl
unlicense | unlicense | (?:the )?unlicense
unlicense | unencumbered | this is free and unencumbered software released into the public domain
beerware | beer ware | beer ware license
postgresql | postgresql | postgresql licen[cs]e
ofl-1.1 | open font | sil open font license(?:(?: version| v)? ?1 1)?
ofl-1.1 | scripts sil org | scripts sil org ofl
bitstream-vera | bitstream | bitstream vera (?:fonts )?(?:copyright|license)
ubuntu-font-1.0 | ubuntu font | ubuntu font licen[cs]e(?:(?: version| v)? ?1 0)?
unicode-3.0 | unicode | unicode license(?: version| v)? ?3
unicode-dfs | unicode | unicode (?:inc )?license agreement data files and software
icu | icu | icu license
w3c | w3c | w3c software (?:notice and license|and document notice and license|license)
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)? license
upl-1.0 | universal permissive | universal permissive license(?:(?: version| v)? ?1 0)?
afl-3.0 | academic free | academic free license(?: version| v)? ?3(?: 0)?
afl-2.1 | academic free | academic free license(?: version| v)? ?2 1
afl | academic free | academic free license
osl-3.0 | open software license | open software license(?: version| v)? ?3(?: 0)?
osl | open software license | open software license
ecl-2.0 | educational community | educational community license(?:(?: version| v)? ?2 0)?
apsl-2.0 | apple public | apple public source license(?:(?: version| v)? ?2 0)?
sissl | sun industry | sun industry standards source license
spl-1.0 | sun public | sun public license
nasa-1.3 | nasa | nasa open source agreement(?:(?: version| v)? ?1 3)?
intel | intel | intel open source license
lppl-1.3c | latex | latex project public license(?: version| v)? ?1 3c?
lppl | latex | latex project public license
qpl-1.0 | q public | q public license(?:(?: version| v)? ?1 0)?
sleepycat | sleepycat | sleepycat (?:public )?license
tcl | tcl | tcl tk license
vim | vim | vim license
zope-2.1 | zope | zope public license(?: version| v)? ?2 1
zope | zope | zope public license
gnuplot | gnuplot | gnuplot license
imagemagick | imagemagick | imagemagick license
json | good not evil | the software shall be used for good not evil
mulan-psl-2.0 | mulan | mulan (?:psl|permissive software license) ?v?2
mulan-psl-1.0 | mulan | mulan (?:psl|permissive software license) ?v?1
odbl-1.0 | open database | open (?:data commons open )?database license(?:(?: version| v)? ?1 0)?
odc-by-1.0 | open data commons | open data commons attribution license
pddl-1.0 | open data commons | open data commons public domain dedication(?: and license)?
cdla-permissive-2.0 | community data | community data license agreement permissive(?: version| v)? ?2 0
cdla-permissive-1.0 | community data | community data license agreement permissive
cdla-sharing-1.0 | community data | community data license agreement sharing
ogl-uk-3.0 | open government | open government licen[cs]e(?: version| v)? ?3(?: 0)?
ogl-uk | open government | open government licen[cs]e
dl-de-by-2.0 | datenlizenz | datenlizenz deutschland namensnennung(?: version)? 2 0
etalab-2.0 | etalab | (?:licence ouverte )?etalab(?: 2 0)?
sspl-1.0 | server side | server side public license(?:(?: version| v)? ?1)?
busl-1.1 | business source | business source license(?:(?: version| v)? ?1 1)?
elastic-2.0 | elastic | elastic license(?: version| v)? ?2(?: 0)?
elastic | elastic | elastic license
commons-clause | commons clause | commons clause
polyform-noncommercial | polyform | polyform noncommercial license
polyform-small-business | polyform | polyform small business license
polyform-shield | polyform | polyform shield license
openrail-m | openrail | (?:creativeml |bigscience )?openrail(?: ?\+?\+? m)?(?: license)?
openrail-m | open rail | (?:creativeml |bigscience )?open rail(?: ?\+?\+? m)?(?: license)?
rail | responsible ai | responsible ai licen[cs]e
llama-community | llama | llama(?: [0-9 ]+)? community license
gemma | gemma | gemma terms of use
public-domain | public domain | (?:released|dedicated|placed|is) (?:in|into|to) the public domain
all-rights-reserved | all rights reserved | copyright .{0,80}all rights reserved
all-rights-reserved | all rights reserved | all rights reserved
proprietary | proprietary | (?:proprietary and confidential|confidential and proprietary)
proprietary | unauthorized copying | unauthorized copying of this file .{0,40}strictly prohibited
commercial | commercial license | (?:a )?commercial license is (?:required|available)
non-commercial | non commercial | for non commercial (?:use|purposes) only
gpl | gpl | gpl
gpl | general public | gnu general public license
lgpl | lgpl | lgpl
agpl | agpl | agpl
"""

#: Phrases that always give their label, whatever else is found around them.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
