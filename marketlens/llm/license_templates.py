"""Licence phrases and notices that the licence scan looks for, in lower case without punctuation."""

# Phrases whose words must stand consecutively, and the label each one gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, text of the notice, and the phrases that a match must hold word for word.
NOTICES = [
    ("apache-notice",
     "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
     "with the license you may obtain a copy of the license at",
     ["apache license version 2 0"]),
    ("bsd-notice",
     "redistribution and use in source and binary forms with or without modification are permitted provided that "
     "the following conditions are met redistributions of source code must retain the above copyright notice this "
     "list of conditions and the following disclaimer",
     ["redistribution and use in source and binary forms"]),
    ("cc-by-nc-notice",
     "this work is licensed under cc by nc 4 0",
     ["cc by nc"]),
    ("cc-by-sa-notice",
     "this work is licensed under cc by sa 4 0",
     ["cc by sa"]),
    ("creative-commons-notice",
     "this work is licensed under a creative commons attribution 4 0 international license",
     ["creative commons attribution"]),
    ("gpl-notice",
     "this work is licensed under the gnu general public license version 3",
     ["gnu general public license version"]),
    ("gpl-or-later-notice",
     "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
     "public license as published by the free software foundation either version 3 of the license or at your option "
     "any later version",
     ["gnu general public license as published by the free software foundation"]),
    ("isc-notice",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
     "granted provided that the above copyright notice and this permission notice appear in all copies",
     ["permission to use copy modify and or distribute this software"]),
    ("lgpl-notice",
     "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser "
     "general public license as published by the free software foundation",
     ["gnu lesser general public license"]),
    ("mit-notice",
     "released under the mit license",
     ["under the mit license"]),
    ("mit-text",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction including without limitation "
     "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
     ["permission is hereby granted free of charge to any person obtaining a copy"]),
    ("mpl-notice",
     "this source code form is subject to the terms of the mozilla public license v 2 0",
     ["mozilla public license"]),
]
