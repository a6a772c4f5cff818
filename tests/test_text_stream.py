"""Text shards are loaded by their headers while they land."""

import pytest

from reelframe.plans.cleaning import clean_episode_links
from reelframe.sources.readers import LINK_COLUMNS
from reelframe.streaming.text_shards import load_text_shards


# Made-up links, some with tabs, quotes and line breaks in a cell.
def test_files_land_in_any_layout_and_are_taken_once(spark, tmp_path):
    landed = tmp_path / "landed"
    landed.mkdir()

    def load():
        table = load_text_shards(spark, str(landed), str(tmp_path / "table"), str(tmp_path / "checkpoint"), LINK_COLUMNS,
                                 clean_episode_links, "tsv", max_files_per_trigger=1)
        return sorted(map(tuple, table.collect()))

    assert load() == []
    (landed / "1.tsv").write_text("tconst\tparentTconst\tseasonNumber\tepisodeNumber\n\"e\t\"\"1\"\"\n\"\ts\t1\t2\n\\N\t\\N\t1\t2\n")
    (landed / "2.tsv").write_text("episodeNumber\tseasonNumber\ttconst\tparentTconst\n4\t3\te2\ts\n")
    first = [('e\t"1"\n', "s", 1, 2), ("e2", "s", 3, 4)]
    assert load() == first == load()
    (landed / "more").mkdir()
    (landed / "more" / "3.tsv").write_text("parentTconst\ttconst\tepisodeNumber\tseasonNumber\ns\te2\t4\t3\n")
    assert load() == [*first, first[1]]
    (landed / "4.tsv").write_text("tconst\tseasonNumber\tepisodeNumber\ne\t1\t2\n")
    with pytest.raises(Exception, match="parentTconst"):
        load()
