"""Operations of a training-text pipeline: cleaning, scoring, deduplication, mixing, archives."""
