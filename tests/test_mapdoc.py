"""The map page holds one circle per marker between its header and footer."""

from __future__ import annotations

import glob
import tempfile

from areapanel.plans.maps import hotspot_map_document, present_hotspots


def test_map_page_has_one_circle_per_marker(spark, small_dir):
    out = tempfile.mkdtemp(prefix="areapanel-map-") + "/map"
    lines = hotspot_map_document(spark, small_dir, out).orderBy("line_no").collect()
    markers = present_hotspots(spark, small_dir).count()
    circles = [r.line for r in lines if r.line.startswith("<circle")]
    assert len(circles) == markers
    assert lines[0].line == "<!DOCTYPE html>" and lines[-1].line == "</body></html>"
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    text = open(glob.glob(f"{out}/page/part-*")[0]).read()
    assert text.count("<circle") == markers and "<br>" not in text
