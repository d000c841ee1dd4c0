"""The compression limits on real prose and on texts with an encoded part."""

from __future__ import annotations

import base64
import random
from pydoc_data.topics import topics

import zstandard

from riskloom.llm import compression_rules

COMPRESS = zstandard.ZstdCompressor(level=compression_rules.LEVEL).compress
PROSE = topics["exceptions"] + topics["naming"] + topics["import"] + topics["objects"]


def kept(text):
    return compression_rules._measures(text, COMPRESS)[-1]


def test_encoded_half_is_found_wherever_it_lies():
    # Made up for the test: random bytes in base64 beside prose.
    encoded = base64.b64encode(random.Random(1).randbytes(30_000)).decode()
    for half in (900, 2000, 4090, 9000):
        prose = PROSE[:half]
        assert not kept(prose + " " + encoded[:half])
        assert not kept(encoded[:half] + " " + prose)


def test_real_prose_is_kept():
    long = [t for t in topics.values() if len(t) >= 4096 and not compression_rules._measures(t, COMPRESS)[-2]]
    assert len(long) > 20 and all(map(kept, long))
    assert all(kept(PROSE[:n]) for n in (600, 1800, 4000, 8180, 18000))
    # The first articles of the Universal Declaration of Human Rights.
    assert kept("सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है। उन्हें बुद्धि और "
                "अन्तरात्मा की देन प्राप्त है और परस्पर उन्हें भाईचारे के भाव से बर्ताव करना चाहिए। सभी को इस घोषणा में "
                "सन्निहित सभी अधिकारों और आज़ादियों को प्राप्त करने का हक़ है और इस मामले में जाति, वर्ण, लिंग, भाषा, धर्म, "
                "राजनीति या अन्य विचार-प्रणाली, किसी देश या समाज विशेष में जन्म, सम्पत्ति या किसी प्रकार की अन्य मर्यादा "
                "आदि के कारण भेदभाव का विचार न किया जाएगा।")
