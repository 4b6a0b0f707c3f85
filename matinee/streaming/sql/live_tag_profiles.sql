SELECT *, json_array_length(genome_tags)::BIGINT AS n_tags FROM ${tag_profiles}
