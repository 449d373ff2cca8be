"""License wordings as templates.

``<<optional>> ... <<end>>`` marks a region that may be missing, ``<<any:a-b>>`` a region
that may be replaced by ``a`` to ``b`` other words, such as the name of a copyright holder.
Everything else is mandatory wording.  Case and punctuation do not count.
"""

#: Phrases that name a license, and the label they give.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label and template of license notices and of whole short licenses.
TEMPLATES = {
    "apache-notice": "licensed under the apache license <<optional>>version <<any:1-2>><<end>>",
    "cc-by-nc-notice": "licensed under <<optional>>a creative commons<<end>> cc by nc <<any:1-2>>",
    "cc-by-notice": "licensed under <<optional>>a creative commons<<end>> cc by 4 0",
    "gpl-notice": """<<optional>>this <<any:1-3>> is<<end>> licensed under the gnu general public license
        <<optional>>as published by the free software foundation<<end>> version <<any:1-1>>""",
    "mit-notice": "released under the <<optional>>terms of the<<end>> mit license",
    "isc": """permission to use copy modify and or distribute this software for any purpose with or
        without fee is hereby granted provided that the above copyright notice and this permission
        notice appear in all copies <<optional>>the software is provided as is and <<any:1-8>>
        disclaims all warranties with regard to this software<<end>>""",
    "mit": """permission is hereby granted free of charge to any person obtaining a copy of
        <<any:1-8>> to deal in the software without restriction including without limitation the
        rights to use copy modify merge publish distribute sublicense and or sell copies of the
        software and to permit persons to whom the software is furnished to do so subject to the
        following conditions the above copyright notice and this permission notice
        <<optional>>including the next paragraph<<end>> shall be included in all copies or
        substantial portions of the software""",
    "bsd": """redistribution and use in source and binary forms with or without modification are
        permitted provided that the following conditions are met <<any:0-1>> redistributions of source
        code must retain the above copyright notice this list of conditions and the following disclaimer
        <<any:0-1>> redistributions in binary form must reproduce the above copyright notice this list
        of conditions and the following disclaimer in the documentation and or other materials
        provided with the distribution""",
}
