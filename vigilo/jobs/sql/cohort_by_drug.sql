SELECT primaryid FROM velnoxa_ps
