"""Signature rules for license statements, most telling first.

Each line is ``label | keyword | pattern``.  A pattern is a regular expression over words in lower case that
are parted by single blanks (so "Version 2.0" reads ``version 2 0``), and it must match whole words.  A rule is
only tried on text that holds its keyword.
"""

RULES = """
spdx-apache-2.0 | spdx | spdx license identifier apache 2 0
spdx-mit | spdx | spdx license identifier mit(?! 0)
spdx-mit-0 | spdx | spdx license identifier mit 0
spdx-bsd-2-clause | spdx | spdx license identifier bsd 2 clause
spdx-bsd-3-clause | spdx | spdx license identifier bsd 3 clause
spdx-gpl-2.0 | spdx | spdx license identifier gpl 2 0(?: only| or later)?
spdx-gpl-3.0 | spdx | spdx license identifier gpl 3 0(?: only| or later)?
spdx-lgpl-2.1 | spdx | spdx license identifier lgpl 2 1(?: only| or later)?
spdx-lgpl-3.0 | spdx | spdx license identifier lgpl 3 0(?: only| or later)?
spdx-agpl-3.0 | spdx | spdx license identifier agpl 3 0(?: only| or later)?
spdx-mpl-2.0 | spdx | spdx license identifier mpl 2 0
spdx-epl-2.0 | spdx | spdx license identifier epl [12] 0
spdx-isc | spdx | spdx license identifier isc
spdx-cc0-1.0 | spdx | spdx license identifier cc0 1 0
spdx-unlicense | spdx | spdx license identifier unlicense
spdx-other | spdx | spdx license identifier [a-z0-9]+
apache-2.0 | apache | licensed under the apache license version 2 0
apache-2.0 | apache | apache license version 2 0(?: january 2004)?
apache-2.0 | apache | apache (?:software )?license v?2(?: 0)?
apache-2.0 | apache | apache org licenses license 2 0(?: txt| html)?
apache-2.0 | contributor | grant of copyright license subject to the terms and conditions of this license each contributor
apache-1.1 | apache | apache software license version 1 1
apache-1.1 | apache | apache license (?:version |v)?1 1
apache-1.0 | apache | apache (?:software )?license (?:version |v)?1 0
apache-1.0 | apache | redistributions of any form whatsoever must retain the following acknowledgment this product includes software developed by the apache group
apache | apache | (?:under|with) (?:the )?apache licen[cs]e
agpl-3.0 | affero | gnu affero general public license (?:as published by the free software foundation )?(?:either )?(?:version |v)3
agpl-3.0 | affero | gnu affero general public license version 3 19 november 2007
agpl-1.0 | affero | affero general public license (?:version |v)1
agpl | affero | (?:gnu )?affero general public license
agpl-3.0 | agpl | agpl ?v?3(?: 0)?
lgpl-3.0 | lesser | gnu lesser general public license (?:as published by the free software foundation )?(?:either )?(?:version |v)3
lgpl-2.1 | lesser | gnu lesser general public license (?:as published by the free software foundation )?(?:either )?(?:version |v)2 1
lgpl-2.0 | library general | gnu library general public license (?:as published by the free software foundation )?(?:either )?(?:version |v)2
lgpl | lesser | gnu lesser general public license
lgpl | library general | gnu library general public license
lgpl-3.0 | lgpl | lgpl ?v?3(?: 0)?
lgpl-2.1 | lgpl | lgpl ?v?2 1
lgpl-2.0 | lgpl | lgpl ?v?2(?: 0)?
gpl-3.0 | gnu | gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version |v)3
gpl-3.0 | gnu | gnu general public license version 3 29 june 2007
gpl-2.0 | gnu | gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version |v)2
gpl-2.0 | gnu | gnu general public license version 2 june 1991
gpl-1.0 | gnu | gnu general public license (?:as published by the free software foundation )?(?:either )?(?:version |v)1
gpl-classpath-exception | classpath | (?:with )?classpath exception
gpl-gcc-exception | gcc | gcc runtime library exception
gpl-font-exception | font | gpl font exception
gpl-3.0 | gpl | gpl ?v?3(?: 0)?
gpl-2.0 | gpl | gpl ?v?2(?: 0)?
gpl | gpl | (?:under|with) (?:the )?gpl
gpl | gnu | gnu general public licence
gfdl-1.3 | free documentation | gnu free documentation license (?:version |v)1 3
gfdl-1.2 | free documentation | gnu free documentation license (?:version |v)1 2
gfdl-1.1 | free documentation | gnu free documentation license (?:version |v)1 1
gfdl | free documentation | gnu free documentation license
gnu-all-permissive | royalty | copying and distribution of this file with or without modification are permitted in any medium without royalty
mit-0 | attribution | mit no attribution
mit | mit license | (?:released|licensed|distributed|available) under (?:the )?(?:terms of the )?mit license
mit | mit licence | mit licence
mit | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | substantial | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit | mit style | mit style licen[cs]e
mit | expat | expat licen[cs]e
mit-modern | modern mit | modern mit variant
x11 | x11 | x11 licen[cs]e
x11 | consortium | except as contained in this notice the name of the x consortium shall not be used in advertising
isc | isc | isc licen[cs]e
isc | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd | zero | zero clause bsd(?: licen[cs]e)?
0bsd | 0bsd | 0bsd(?: licen[cs]e)?
bsd-1-clause | bsd | bsd 1 clause(?: licen[cs]e)?
bsd-2-clause | bsd | (?:simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd)(?: licen[cs]e)?
bsd-2-clause | freebsd | freebsd licen[cs]e
bsd-3-clause | bsd | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: licen[cs]e)?
bsd-4-clause | bsd | (?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd)(?: licen[cs]e)?
bsd-3-clause | endorse | neither the name of [a-z0-9 ]{1,80} nor the names of its contributors may be used to endorse or promote products
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd | redistributions | redistributions of source code must retain the above copyright notice
bsd | bsd | bsd (?:style )?licen[cs]e
bsd-patent | bsd | bsd 2 clause plus patent(?: licen[cs]e)?
mpl-2.0 | mozilla | mozilla public licen[cs]e (?:version |v)2(?: 0)?
mpl-1.1 | mozilla | mozilla public licen[cs]e (?:version |v)1 1
mpl-1.0 | mozilla | mozilla public licen[cs]e (?:version |v)1 0
mpl | mozilla | mozilla public licen[cs]e
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license
npl-1.1 | netscape | netscape public licen[cs]e(?: (?:version |v)1 [01])?
epl-2.0 | eclipse | eclipse public licen[cs]e (?:version |v)2(?: 0)?
epl-1.0 | eclipse | eclipse public licen[cs]e (?:version |v)1(?: 0)?
epl | eclipse | eclipse public licen[cs]e
edl-1.0 | eclipse | eclipse distribution licen[cs]e(?: (?:version |v)1 0)?
cpl-1.0 | common public | common public licen[cs]e(?: (?:version |v)1 0)?
ipl-1.0 | ibm | ibm public licen[cs]e(?: (?:version |v)1 0)?
cddl-1.1 | cddl | cddl (?:version |v)?1 1
cddl-1.0 | cddl | cddl(?: (?:version |v)?1 0)?
cddl-1.0 | common development | common development and distribution licen[cs]e
eupl-1.2 | european union | european union public licen[cs]e (?:version |v)1 2
eupl-1.1 | european union | european union public licen[cs]e (?:version |v)1 1
eupl | european union | european union public licen[cs]e
eupl-1.2 | eupl | eupl ?v?1 2
osl-3.0 | open software | open software licen[cs]e (?:version |v)3 0
osl | open software | open software licen[cs]e
afl-3.0 | academic free | academic free licen[cs]e (?:version |v)3 0
afl | academic free | academic free licen[cs]e
artistic-2.0 | artistic | artistic licen[cs]e (?:version |v)?2(?: 0)?
artistic-1.0 | artistic | artistic licen[cs]e (?:version |v)?1(?: 0)?
artistic | artistic | artistic licen[cs]e
clarified-artistic | clarified | clarified artistic licen[cs]e
perl | perl | (?:under )?the same terms as perl(?: itself)?
python-2.0 | python | python software foundation licen[cs]e(?: (?:version |v)2)?
python-2.0 | python | psf licen[cs]e agreement for python
cnri-python | cnri | cnri (?:open source )?licen[cs]e agreement
ruby | ruby | ruby licen[cs]e
php-3.01 | php | php licen[cs]e (?:version |v)3 01
php-3.0 | php | php licen[cs]e(?: (?:version |v)3 0)?
zend-2.0 | zend | zend (?:engine )?licen[cs]e(?: (?:version |v)2 0)?
zpl-2.1 | zope | zope public licen[cs]e (?:version |v)2 1
zpl | zope | zope public licen[cs]e
w3c | w3c | w3c software (?:and document )?(?:notice and )?licen[cs]e
zlib | zlib | zlib(?: libpng)? licen[cs]e
zlib | misrepresented | the origin of this software must not be misrepresented
libpng-2.0 | libpng | (?:png reference library|libpng) licen[cs]e(?: version 2)?
libtiff | libtiff | libtiff licen[cs]e
ijg | jpeg | independent jpeg group s? ?(?:licen[cs]e|software)
openssl | openssl | openssl licen[cs]e
openssl | openssl | this product includes software developed by the openssl project
ssleay | ssleay | (?:original )?ssleay licen[cs]e
curl | curl | curl licen[cs]e
bzip2 | bzip2 | bzip2 licen[cs]e
info-zip | zip | info zip licen[cs]e
icu | icu | icu licen[cs]e
unicode-dfs | unicode | unicode (?:inc )?licen[cs]e agreement(?: data files and software)?
unicode-3.0 | unicode | unicode licen[cs]e v3
ntp | ntp | ntp licen[cs]e
tcl | tcl | tcl tk licen[cs]e
vim | vim | vim licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
sqlite-blessing | blessing | the author disclaims copyright to this source code in place of a legal notice here is a blessing
boost-1.0 | boost | boost software licen[cs]e(?: (?:version |v)1 0)?
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
ms-pl | ms pl | ms pl licen[cs]e
apsl-2.0 | apple | apple public source licen[cs]e(?: (?:version |v)2 0)?
apsl-1.0 | apple | apple public source licen[cs]e (?:version |v)1 [012]
intel | intel | intel (?:open source|simplified software) licen[cs]e
qpl-1.0 | q public | q public licen[cs]e(?: (?:version |v)1 0)?
sissl | sun | sun industry standards source licen[cs]e
spl-1.0 | sun | sun public licen[cs]e(?: (?:version |v)1 0)?
nasa-1.3 | nasa | nasa open source agreement(?: (?:version |v)?1 3)?
ncsa | illinois | university of illinois(?: ncsa)? open source licen[cs]e
ecl-2.0 | educational community | educational community licen[cs]e(?: (?:version |v)2 0)?
upl-1.0 | universal permissive | universal permissive licen[cs]e(?: (?:version |v)1 0)?
cecill-2.1 | cecill | cecill (?:version |v)?2 1
cecill-b | cecill | cecill b
cecill-c | cecill | cecill c
cecill | cecill | cecill(?: licen[cs]e)?
mulan-2.0 | mulan | mulan (?:psl|permissive software licen[cs]e) ?(?:version |v)?2
mulan-1.0 | mulan | mulan (?:psl|permissive software licen[cs]e)(?: ?(?:version |v)?1)?
reciprocal-1.5 | reciprocal | reciprocal public licen[cs]e(?: 1 5)?
simple-2.0 | simple public | simple public licen[cs]e(?: 2 0)?
sleepycat | sleepycat | sleepycat licen[cs]e
watcom-1.0 | watcom | sybase open watcom public licen[cs]e
wxwindows | wxwindows | wxwindows library licen[cs]e
latex-1.3c | latex | latex project public licen[cs]e(?: (?:version |v)1 3c?)?
latex | lppl | lppl(?: (?:version |v)?1 [0-3]c?)?
ofl-1.1 | font | sil open font licen[cs]e(?: (?:version |v)?1 1)?
ofl-1.1 | ofl | ofl (?:version |v)?1 1
ubuntu-font-1.0 | ubuntu | ubuntu font licen[cs]e(?: (?:version |v)?1 0)?
bitstream-vera | bitstream | bitstream vera (?:fonts )?(?:copyright|licen[cs]e)
unlicense | unencumbered | this is free and unencumbered software released into the public domain
unlicense | unlicense | (?:the )?unlicense(?: org)?
wtfpl | wtfpl | wtfpl(?: (?:version |v)?2)?
wtfpl | fuck | do what the fuck you want to public licen[cs]e
beerware | beerware | beerware licen[cs]e
beerware | beer | beer ware licen[cs]e
json | not evil | the software shall be used for good not evil
elastic-2.0 | elastic | elastic licen[cs]e (?:version |v)?2(?: 0)?
elastic | elastic | elastic licen[cs]e
sspl-1.0 | server side | server side public licen[cs]e(?: (?:version |v)1)?
busl-1.1 | business source | business source licen[cs]e(?: (?:version |v)?1 1)?
commons-clause | commons | commons clause(?: licen[cs]e condition)?(?: (?:version |v)1 0)?
polyform | polyform | polyform (?:noncommercial|shield|strict|small business|free trial|perimeter)(?: licen[cs]e)?
confluent | confluent | confluent community licen[cs]e
redis-source | redis | redis source available licen[cs]e
parity | parity | parity public licen[cs]e
prosperity | prosperity | prosperity public licen[cs]e
blue-oak-1.0 | oak model | blue oak model licen[cs]e(?: 1 0 0)?
hippocratic | hippocratic | hippocratic licen[cs]e
openrail | openrail | (?:creativeml |bigscience )?openrail(?: [ms])?(?: licen[cs]e)?
rail | responsible ai | responsible ai licen[cs]e
llama-community | llama | llama [0-9 ]{0,4}community licen[cs]e(?: agreement)?
gemma-terms | gemma | gemma terms of use
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | dedication | creative commons public domain dedication
cc-by-nc-nd-4.0 | cc by | cc by nc nd 4 0
cc-by-nc-nd | cc by | cc by nc nd(?: [123] [05])?
cc-by-nc-sa-4.0 | cc by | cc by nc sa 4 0
cc-by-nc-sa | cc by | cc by nc sa(?: [123] [05])?
cc-by-nc-4.0 | cc by | cc by nc 4 0
cc-by-nc | cc by | cc by nc(?: [123] [05])?
cc-by-nd-4.0 | cc by | cc by nd 4 0
cc-by-nd | cc by | cc by nd(?: [123] [05])?
cc-by-sa-4.0 | cc by | cc by sa 4 0
cc-by-sa-3.0 | cc by | cc by sa 3 0
cc-by-sa | cc by | cc by sa(?: [12] [05])?
cc-by-4.0 | cc by | cc by 4 0
cc-by-3.0 | cc by | cc by 3 0
cc-by-2.0 | cc by | cc by 2 [05]
cc-by-nc-nd | creative | creative commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike
cc-by-nc | creative | creative commons attribution non ?commercial
cc-by-nd | creative | creative commons attribution no ?deriv(?:ative)?s
cc-by-sa | creative | creative commons attribution share ?alike
cc-by-4.0 | creative | creative commons attribution 4 0
cc-by | creative | creative commons attribution
cc-by-sa | creativecommons | creativecommons org licenses by sa
cc-by | creativecommons | creativecommons org licenses by
cc | creative | creative commons licen[cs]e
odbl-1.0 | database | open (?:data commons )?(?:open )?database licen[cs]e(?: (?:version |v)?1 0)?
odbl-1.0 | odbl | odbl(?: (?:version |v)?1 0)?
odc-by-1.0 | commons | open data commons attribution licen[cs]e(?: (?:version |v)?1 0)?
pddl-1.0 | commons | open data commons public domain dedication(?: and licen[cs]e)?
cdla-permissive-2.0 | community data | community data licen[cs]e agreement permissive(?: (?:version |v)?[12] 0)?
cdla-sharing-1.0 | community data | community data licen[cs]e agreement sharing(?: (?:version |v)?1 0)?
ogl-uk-3.0 | open government | open government licen[cs]e (?:version |v)?3 0
ogl | open government | open government licen[cs]e
etalab-2.0 | etalab | (?:licence ouverte|open licence) (?:etalab )?(?:version |v)?2 0
dl-de-by-2.0 | datenlizenz | datenlizenz deutschland namensnennung (?:version )?2 0
public-domain | public domain | (?:released|placed|dedicated|is|are) (?:in|into|to)? ?(?:the )?public domain
all-rights-reserved | rights reserved | all rights reserved
proprietary | proprietary | (?:proprietary and confidential|confidential and proprietary)
proprietary | unauthorized | unauthorized copying of this file via any medium is strictly prohibited
proprietary | redistribute | you may not (?:copy modify or )?redistribute
"""


def rules() -> list[tuple[str, str, str]]:
    """The rules in order: label, keyword and pattern."""
    return [tuple(part.strip() for part in line.split(" | ")) for line in RULES.strip().splitlines()]
