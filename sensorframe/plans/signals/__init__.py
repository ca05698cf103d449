"""Jobs that repair, align, downsample and describe sensor signals."""
