SELECT caseid, primaryid, version, quarter FROM cur_demo
