"""The digest array of URL rules with a long list of hosts."""

import tempfile

from lotlens.llm import url_filter


def test_a_million_blocked_hosts_are_found_and_no_others():
    hosts = (f"site{i}.example" for i in range(1_000_000))  # Made-up names.
    folder = tempfile.mkdtemp(prefix="lotlens-test-", dir="/tmp")
    index = url_filter.Rules(url_filter.write_rules(folder, [("allow", "site7.example", "")], hosts))
    assert len(index.digests) == 1_000_000
    wanted = [f"site{i}.example" for i in range(0, 1_000_000, 997)]
    at = index.find(wanted)
    assert [index.text(i) for i in at] == wanted
    assert {index.verdict(i) for i in at} == {"listed"}
    assert index.verdict(index.find(["site7.example"])[0]) == "allow"
    assert (index.find([f"site{i}.example" for i in range(1_000_000, 1_002_000)] + ["", "example"]) == -1).all()
