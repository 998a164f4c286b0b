"""Table maintenance: merges, history tracking, repairs, data erasure and compaction."""
