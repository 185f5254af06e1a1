"""Operations for preparing text collections that language models are trained on."""
