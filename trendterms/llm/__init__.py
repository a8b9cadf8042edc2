"""Operations of a pipeline that prepares text corpora for training language models."""
